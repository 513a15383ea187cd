WITH kept AS ${stored_windows}
SELECT * FROM ${newest_windows:kept}
