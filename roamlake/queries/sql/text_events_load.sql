WITH fields AS (
    SELECT DISTINCT event_id, event_type, date,
           unnest(['message_id', 'message_from', 'message_to', 'message_ts', 'datetime', 'user',
                   'subscription_channel', 'lat', 'lon']) AS field,
           trim(unnest([event.message_id, event.message_from, event.message_to, event.message_ts, event.datetime,
                        event.user, event.subscription_channel, lat, lon]), ' ') AS text
    FROM text_events
), typed AS (
    SELECT *,
           CASE WHEN field NOT IN ('message_ts', 'datetime', 'lat', 'lon') AND regexp_full_match(text, '[0-9]{1,18}')
                THEN try_cast(text AS BIGINT) END AS id,
           CASE WHEN field IN ('message_ts', 'datetime') AND text NOT LIKE '0000%'
                 AND regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z?')
                THEN try_cast(left(rtrim(text, 'Z'), 26) AS TIMESTAMP) END AS moment,
           CASE WHEN regexp_full_match(text, '[+-]?[0-9]+([.,][0-9]+)?')
                 AND abs(try_cast(replace(text, ',', '.') AS DOUBLE))
                     <= CASE field WHEN 'lat' THEN 90 WHEN 'lon' THEN 180 END
                THEN try_cast(replace(text, ',', '.') AS DOUBLE) END AS angle
    FROM fields
)
SELECT event_id, event_type,
       max(id) FILTER (field = 'message_id') AS message_id,
       max(id) FILTER (field = 'message_from') AS message_from,
       max(id) FILTER (field = 'message_to') AS message_to,
       max(moment) FILTER (field = 'message_ts') AS message_ts,
       max(moment) FILTER (field = 'datetime') AS datetime,
       max(id) FILTER (field = 'user') AS "user",
       max(id) FILTER (field = 'subscription_channel') AS subscription_channel,
       max(angle) FILTER (field = 'lat') AS lat,
       max(angle) FILTER (field = 'lon') AS lon,
       date,
       coalesce(list(field ORDER BY field) FILTER (text <> '' AND id IS NULL AND moment IS NULL AND angle IS NULL), [])
           AS bad_fields
FROM typed GROUP BY event_id, event_type, date
