-- The keys and values of each object in `texts(id, body)`. A malformed text has no `object_pos`.
listed AS (
  SELECT id, if(
    regexp_matches(body, '^[ \t\r\n]*\['),
    body,
    '[' || regexp_replace(body, '\}([ \t\r]*\n[ \t\r\n]*\{)', '},\1', 'g') || ']'
  ) AS body
  FROM texts
),
parsed AS (
  SELECT id, CASE
    WHEN json_valid(body)
      AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]|NaN|Inf')
    THEN json_extract(body, '$$[*]')
  END AS items
  FROM listed
),
checked AS (
  SELECT id, items,
    coalesce(list_bool_and(list_transform(items, lambda o: json_type(o) = 'OBJECT')), false)
      AS sound
  FROM parsed
),
objects AS (
  SELECT id, (generate_subscripts(items, 1) - 1)::INT AS object_pos, unnest(items) AS item
  FROM checked WHERE sound
  UNION ALL
  SELECT id, NULL, NULL FROM checked WHERE NOT sound
),
entries AS (
  SELECT id, object_pos,
    CASE
      WHEN len(list_filter(json_keys(item), lambda k: k = 'symb')) = 1
        AND json_type(item, '$$.symb') = 'VARCHAR'
      THEN nullif(item ->> 'symb', '')
    END AS symb,
    list_transform(
      list_filter(
        list_zip(json_keys(item), json_extract_string(item, '$$.*')), lambda e: e[1] <> 'symb'
      ),
      lambda e: {
        'label': e[1],
        'price': CASE
          WHEN regexp_full_match(e[2], '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(e[2] AS DOUBLE))
          THEN try_cast(e[2] AS DOUBLE)
        END
      }
    ) AS bars
  FROM objects
)
