-- The kind of value for each of DuckDB's JSON types.
SELECT * FROM (VALUES
    ('NULL', 'null'), ('VARCHAR', 'string'), ('BOOLEAN', 'boolean'), ('ARRAY', 'array'),
    ('OBJECT', 'object'), ('BIGINT', 'number'), ('UBIGINT', 'number'), ('DOUBLE', 'number')
) AS kinds (type, kind)
