-- Write to this run's own folder, then switch the table over: a rerun doubles nothing.
INSERT OVERWRITE DIRECTORY :run_folder '/signups' USING parquet
SELECT user_id, country, email, ts FROM signups_input;

ALTER TABLE events.signups SET LOCATION :run_folder '/signups';
