-- Each v3 reading's London wall-clock time, rounded to the nearest hour (halves to even), as a UTC
-- instant: of the instants whose London time is that hour, the earlier; when the hour does not exist,
-- the neighbouring hour on the reading's side.
WITH l AS (SELECT id, timestamp, timezone('Europe/London', timestamp) AS local_time FROM readings_v3),
q AS (SELECT *, epoch_us(local_time) AS us, floor(epoch_us(local_time) / 3600000000) AS qh FROM l),
h AS (
  SELECT id, timestamp, local_time,
         make_timestamp(CAST((qh + CASE WHEN us - qh * 3600000000 > 1800000000
                                         OR (us - qh * 3600000000 = 1800000000 AND qh % 2 = 1) THEN 1 ELSE 0 END)
                             * 3600000000 AS BIGINT)) AS hr
  FROM q),
g AS (
  SELECT *, CASE WHEN timezone('Europe/London', (hr - INTERVAL 1 HOUR) AT TIME ZONE 'UTC') = hr
                   OR timezone('Europe/London', hr AT TIME ZONE 'UTC') = hr THEN hr
                 WHEN local_time < hr THEN hr - INTERVAL 1 HOUR ELSE hr + INTERVAL 1 HOUR END AS h2
  FROM h)
SELECT id, timestamp, local_time,
       CASE WHEN timezone('Europe/London', (h2 - INTERVAL 1 HOUR) AT TIME ZONE 'UTC') = h2
            THEN (h2 - INTERVAL 1 HOUR) AT TIME ZONE 'UTC' ELSE h2 AT TIME ZONE 'UTC' END AS snapped
FROM g
