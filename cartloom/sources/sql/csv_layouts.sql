FROM (VALUES
    ('orders', ['bigint', 'bigint', 'text', 'int', 'int', 'int', 'double'], 10),
    ('order_products__prior', ['bigint', 'bigint', 'int', 'int'], 0),
    ('order_products__train', ['bigint', 'bigint', 'int', 'int'], 0),
    ('products', ['bigint', 'text', 'bigint', 'bigint'], 500),
    ('aisles', ['bigint', 'text'], 100),
    ('departments', ['bigint', 'text'], 100)
) AS layouts(dataset, kinds, max_length)
