-- Each distinct log file path with the device id taken from its file name.
SELECT DISTINCT log_file,
  regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id
FROM power_readings WHERE log_file IS NOT NULL
