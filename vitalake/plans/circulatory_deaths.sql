SELECT * FROM {{complete_certificates}} WHERE starts_with(causa_def, 'I')
