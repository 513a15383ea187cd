WITH decoded AS ${log_activities}
SELECT * FROM ${newest_windows:decoded}
