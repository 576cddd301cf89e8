-- The schema and its two tables, empty until the next steps point them at a load.
CREATE SCHEMA IF NOT EXISTS events LOCATION :target;

CREATE TABLE IF NOT EXISTS events.signups (
    user_id BIGINT,
    country STRING,
    email STRING,
    ts TIMESTAMP
) USING parquet LOCATION :target '/empty/signups';

CREATE TABLE IF NOT EXISTS events.purchases (
    purchase_id BIGINT,
    user_id BIGINT,
    item_id STRING,
    amount DECIMAL(18, 2),
    ts TIMESTAMP
) USING parquet LOCATION :target '/empty/purchases';
