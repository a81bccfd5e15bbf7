SELECT * FROM {{listed_items: 'Eventhouse', 'KQLDatabase', 'Eventstream'}}
