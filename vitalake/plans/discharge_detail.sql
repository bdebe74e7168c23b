SELECT * EXCLUDE (source_name, line_no) FROM {{traced_discharge_detail}}
