SELECT * FROM {{traced_discharge_detail}}
