SELECT * EXCLUDE (log_time), event_timestamp::DATE AS event_date FROM ${log_activities}
