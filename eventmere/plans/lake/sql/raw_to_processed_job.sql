SELECT *, ts::DATE AS event_date FROM ({{clean_events}})
