-- Every record of the log tree with its device id and its path below the root.
SELECT regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
  log_file AS relative_path, ts, pw
FROM power_readings
