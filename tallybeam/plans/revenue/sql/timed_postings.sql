-- Clean postings with the time at which they were keyed in, where that time is valid.
SELECT *,
       if(regexp_full_match(time_stamp, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'),
          epoch(try_cast(time_stamp AS TIME))::INTEGER, NULL) AS seconds,
       date_stamp + to_seconds(seconds) AS entered_at
FROM job_cost_lines
