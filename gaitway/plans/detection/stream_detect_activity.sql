WITH decoded AS ${log_readings}
SELECT * FROM ${finished:decoded}
