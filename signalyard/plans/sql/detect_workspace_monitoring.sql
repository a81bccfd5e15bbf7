SELECT * FROM {{monitoring}}
