-- Facts of every registry schema: record name and namespace, field names in writer order, the
-- event type its name maps to, a long eventTime field, and a playerId union that includes null.
WITH parsed AS (
    SELECT schema_id,
           json_extract_string(schema_json, '$.name') AS full_name,
           json_extract_string(schema_json, '$.namespace') AS ns_attr,
           from_json(json_extract(schema_json, '$.fields'), '[{"name": "VARCHAR", "type": "JSON"}]') AS fields
    FROM avro_schemas
), named AS (
    SELECT schema_id, fields,
           CASE WHEN contains(full_name, '.') THEN regexp_extract(full_name, '([^.]*)$', 1)
                ELSE full_name END AS record_name,
           CASE WHEN contains(full_name, '.') THEN regexp_extract(full_name, '^(.*)\.[^.]*$', 1)
                ELSE nullif(ns_attr, '') END AS namespace
    FROM parsed
)
SELECT schema_id,
       record_name,
       namespace,
       list_transform(fields, lambda f: f.name) AS field_names,
       CASE record_name WHEN 'PlayerRegistered' THEN 'REGISTERED'
                        WHEN 'PlayerOnline' THEN 'ONLINE'
                        WHEN 'PlayerOffline' THEN 'OFFLINE' END AS event_type,
       len(list_filter(fields, lambda f: f.name = 'eventTime' AND (
               (json_type(f.type) = 'VARCHAR' AND json_extract_string(f.type, '$') = 'long')
            OR (json_type(f.type) = 'OBJECT' AND json_extract_string(f.type, '$.type') = 'long')
            OR (json_type(f.type) = 'ARRAY' AND list_contains(json_extract_string(f.type, '$[*]'), 'long'))
       ))) > 0 AS has_event_time,
       len(list_filter(fields, lambda f: f.name = 'playerId' AND json_type(f.type) = 'ARRAY'
            AND list_contains(json_extract_string(f.type, '$[*]'), 'null'))) > 0 AS player_id_nullable
FROM named
