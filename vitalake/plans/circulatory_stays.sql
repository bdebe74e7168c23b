SELECT * FROM {{typed_stays}} WHERE is_kept
