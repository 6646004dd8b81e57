SELECT * FROM {{archive}}
