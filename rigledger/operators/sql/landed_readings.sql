-- Every landed power record unchanged, with the device id taken from its file name.
SELECT regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
  log_file, line_no, ts, pw, landed_at
FROM power_readings
