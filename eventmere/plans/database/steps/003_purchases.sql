-- Write to this run's own folder, then switch the table over: a rerun doubles nothing.
INSERT OVERWRITE DIRECTORY :run_folder '/purchases' USING parquet
SELECT purchase_id, user_id, item_id, amount, ts FROM purchases_input;

ALTER TABLE events.purchases SET LOCATION :run_folder '/purchases';
