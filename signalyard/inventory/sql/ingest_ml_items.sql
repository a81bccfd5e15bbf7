SELECT * FROM {{listed_items: 'MLModel', 'MLExperiment'}}
