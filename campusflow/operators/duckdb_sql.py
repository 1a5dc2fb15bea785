"""Independent statements of what the queries return, as DuckDB SQL.

Each constant is one SELECT over the stored tables registered as views under
their own names (``attendance_log``, ``publication_log``, ``campus_roster``,
``events``).  They restate the reading rules of this library in a second
engine so that tests can compare the Spark jobs against them row for row.
They are written for clarity, not speed: each reads the whole log in one
process.

All of them start from ``CLASSIFIED_LINES``, a chain of CTEs that reads
every line of both logs: normalisation, field split, time and integer
parsing, and the first failing check (``reason``).
"""

from __future__ import annotations

CLASSIFIED_LINES = r"""
WITH raw_lines AS (
    SELECT 'attendance' AS log, line_id, line, landed_at FROM attendance_log
    UNION ALL
    SELECT 'publication' AS log, line_id, line, landed_at FROM publication_log
), normalized_lines AS (
    SELECT *,
        regexp_extract(replace(rtrim(line, chr(10)), chr(10), ', '), '^[^\[\]]*', 0) AS normalized
    FROM raw_lines
), split_lines AS (
    SELECT *,
        CASE
            WHEN strpos(normalized, '|') = 0 THEN [normalized]
            WHEN rtrim(normalized, '|') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(normalized, '|'), '|')
        END AS fields
    FROM normalized_lines
), field_lines AS (
    SELECT *,
        coalesce(len(fields), 0) AS field_count,
        fields[1] AS time_text,
        fields[2] AS organization,
        fields[3] AS person_text,
        fields[4] AS last_text
    FROM split_lines
), time_parts AS (
    SELECT *,
        coalesce(regexp_full_match(time_text,
            '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false) AS time_shaped,
        TRY_CAST(substr(time_text, 1, 4) AS INTEGER) AS t_year,
        TRY_CAST(substr(time_text, 6, 2) AS INTEGER) AS t_month,
        TRY_CAST(substr(time_text, 9, 2) AS INTEGER) AS t_day,
        TRY_CAST(substr(time_text, 12, 2) AS INTEGER) AS t_hour,
        TRY_CAST(substr(time_text, 15, 2) AS INTEGER) AS t_minute,
        TRY_CAST(substr(time_text, 18, 2) AS INTEGER) AS t_second
    FROM field_lines
), typed_lines AS (
    SELECT *,
        CASE WHEN time_shaped AND t_year >= 1 AND t_month BETWEEN 1 AND 12
                  AND t_day BETWEEN 1 AND 31
                  AND ((t_hour <= 23 AND t_minute <= 59 AND t_second <= 59)
                       OR (t_hour = 24 AND t_minute = 0 AND t_second = 0))
             THEN CAST(make_date(t_year, t_month, 1) AS TIMESTAMP)
                  + to_days(least(t_day, day(last_day(make_date(t_year, t_month, 1)))) - 1)
                  + to_hours(t_hour) + to_minutes(t_minute) + to_seconds(t_second)
        END AS ts,
        CASE WHEN regexp_full_match(person_text, '[+-]?[0-9]+')
             THEN TRY_CAST(person_text AS INTEGER) END AS person_int,
        CASE WHEN regexp_full_match(last_text, '[+-]?[0-9]+')
             THEN TRY_CAST(last_text AS INTEGER) END AS direction_int
    FROM time_parts
), classified_lines AS (
    SELECT *,
        CASE
            WHEN field_count < 4 THEN 'field_count'
            WHEN ts IS NULL THEN 'timestamp'
            WHEN log = 'attendance' AND person_int IS NULL THEN 'person_id'
            WHEN log = 'attendance' AND direction_int IS NULL THEN 'direction'
        END AS reason
    FROM typed_lines
), attendance_events AS (
    SELECT line_id, ts, organization, person_int AS person_id, direction_int AS direction
    FROM classified_lines WHERE log = 'attendance' AND reason IS NULL
), publication_events AS (
    SELECT line_id, ts, organization, person_text AS person_id, last_text AS publication_id
    FROM classified_lines WHERE log = 'publication' AND reason IS NULL
), attendance_fact_rows AS (
    SELECT line_id, CAST(year(ts) AS INTEGER) AS year, person_id,
           CAST(hour(ts) * direction AS INTEGER) AS signed_hour, direction
    FROM attendance_events
), publication_fact_rows AS (
    SELECT line_id, CAST(year(ts) AS INTEGER) AS year, person_id, publication_id
    FROM publication_events
), hours_per_year AS (
    SELECT year, person_id, CAST(sum(signed_hour) AS BIGINT) AS hours
    FROM (SELECT DISTINCT year, person_id, signed_hour, direction FROM attendance_fact_rows)
    GROUP BY year, person_id
), publications_per_year AS (
    SELECT year, person_id, count(*) AS count_pub,
           CASE WHEN regexp_full_match(person_id, '[+-]?[0-9]+')
                THEN TRY_CAST(person_id AS INTEGER) END AS badge
    FROM (SELECT DISTINCT year, person_id, publication_id FROM publication_fact_rows)
    GROUP BY year, person_id
), report AS (
    SELECT coalesce(h.year, p.year) AS year,
           CASE WHEN h.person_id IS NOT NULL THEN CAST(h.person_id AS VARCHAR)
                ELSE p.person_id END AS person_id,
           coalesce(p.count_pub, 0) AS count_pub,
           coalesce(h.hours, 0) AS hours
    FROM hours_per_year h
    FULL JOIN publications_per_year p ON h.year = p.year AND h.person_id = p.badge
)
"""

NORMALIZED_LINES_SQL = CLASSIFIED_LINES + """
SELECT log, line_id, normalized AS value FROM normalized_lines
"""

LINE_FIELDS_SQL = CLASSIFIED_LINES + """
SELECT log, line_id, fields FROM split_lines
"""

LOCAL_TIMES_SQL = CLASSIFIED_LINES + """
SELECT log, line_id, ts FROM classified_lines
"""

STRICT_INTS_SQL = CLASSIFIED_LINES + """
SELECT line_id, person_int AS person_id, direction_int AS direction
FROM classified_lines WHERE log = 'attendance'
"""

ATTENDANCE_EVENTS_SQL = CLASSIFIED_LINES + """
SELECT * FROM attendance_events
"""

PUBLICATION_EVENTS_SQL = CLASSIFIED_LINES + """
SELECT * FROM publication_events
"""

INVALID_LINES_SQL = CLASSIFIED_LINES + """
SELECT log, line_id, line, reason FROM classified_lines WHERE reason IS NOT NULL
"""

LINE_OUTCOMES_SQL = CLASSIFIED_LINES + """
SELECT log, coalesce(reason, 'ok') AS outcome, count(*) AS lines,
       count(DISTINCT line) AS distinct_lines
FROM classified_lines GROUP BY 1, 2
"""

REPEATED_LINES_SQL = CLASSIFIED_LINES + """
SELECT log, line, count(*) AS copies,
       CAST(min(landed_at) AS TIMESTAMP) AS first_landed,
       CAST(max(landed_at) AS TIMESTAMP) AS last_landed
FROM raw_lines GROUP BY log, line HAVING count(*) >= 2
"""

ATTENDANCE_FACTS_SQL = CLASSIFIED_LINES + """
SELECT * FROM attendance_fact_rows
"""

PUBLICATION_FACTS_SQL = CLASSIFIED_LINES + """
SELECT * FROM publication_fact_rows
"""

DISTINCT_ATTENDANCE_FACTS_SQL = CLASSIFIED_LINES + """
SELECT DISTINCT year, person_id, signed_hour, direction FROM attendance_fact_rows
"""

DISTINCT_PUBLICATION_FACTS_SQL = CLASSIFIED_LINES + """
SELECT DISTINCT year, person_id, publication_id FROM publication_fact_rows
"""

HOURS_PER_YEAR_SQL = CLASSIFIED_LINES + """
SELECT * FROM hours_per_year
"""

PUBLICATIONS_PER_YEAR_SQL = CLASSIFIED_LINES + """
SELECT year, person_id, count_pub FROM publications_per_year
"""

YEARLY_REPORT_SQL = CLASSIFIED_LINES + """
SELECT * FROM report
"""

AUTHOR_BADGE_MATCH_SQL = CLASSIFIED_LINES + """
SELECT p.year, p.person_id AS author_text, h.person_id AS matched_person_id
FROM publications_per_year p
LEFT JOIN hours_per_year h ON h.year = p.year AND h.person_id = p.badge
"""

REPORT_TEXT_LINES_SQL = CLASSIFIED_LINES + """
SELECT '[' || year || ',' || person_id || ',' || count_pub || ',' || hours || ']' AS value
FROM report
"""

ORDERED_REPORT_SQL = CLASSIFIED_LINES + """
SELECT row_number() OVER (
           ORDER BY year,
                    CASE WHEN regexp_full_match(person_id, '[+-]?[0-9]+')
                         THEN TRY_CAST(person_id AS INTEGER) END NULLS FIRST,
                    person_id, count_pub, hours) AS position,
       year, person_id, count_pub, hours
FROM report
"""

REPORT_HEAD_SQL = "SELECT * FROM (" + ORDERED_REPORT_SQL + ") WHERE position <= 20"

UNLISTED_BADGES_SQL = CLASSIFIED_LINES + """
, seen_attending AS (
    SELECT person_id, count(*) AS lines FROM attendance_events GROUP BY person_id
), seen_publishing AS (
    SELECT person_int AS person_id, count(*) AS lines
    FROM classified_lines
    WHERE log = 'publication' AND reason IS NULL AND person_int IS NOT NULL
    GROUP BY person_int
)
SELECT coalesce(a.person_id, p.person_id) AS person_id,
       coalesce(a.lines, 0) AS attendance_lines,
       coalesce(p.lines, 0) AS publication_lines
FROM seen_attending a FULL JOIN seen_publishing p ON a.person_id = p.person_id
WHERE coalesce(a.person_id, p.person_id) NOT IN (
    SELECT person_id FROM campus_roster WHERE person_id IS NOT NULL)
"""

PAIRED_VISITS_SQL = CLASSIFIED_LINES + """
, moves AS (
    SELECT DISTINCT person_id, ts, direction FROM attendance_events WHERE direction IN (-1, 1)
), ordered_moves AS (
    SELECT *,
        lead(ts) OVER (PARTITION BY person_id ORDER BY ts, direction) AS next_ts,
        lead(direction) OVER (PARTITION BY person_id ORDER BY ts, direction) AS next_dir
    FROM moves
), flagged AS (
    SELECT *, coalesce(direction = -1 AND next_dir = 1, false) AS is_visit FROM ordered_moves
), contributions AS (
    SELECT CAST(year(ts) AS INTEGER) AS year, person_id, 1 AS events,
           CASE WHEN is_visit THEN 1 ELSE 0 END AS visits,
           CASE WHEN is_visit THEN date_diff('second', ts, next_ts) ELSE 0 END AS seconds,
           0 AS paired_exits
    FROM flagged
    UNION ALL
    SELECT CAST(year(next_ts) AS INTEGER), person_id, 0, 0, 0, 1 FROM flagged WHERE is_visit
)
SELECT year, person_id,
       CAST(sum(visits) AS BIGINT) AS visits,
       CAST(sum(seconds) AS DOUBLE) / 3600.0 AS hours,
       CAST(sum(events) - sum(visits) - sum(paired_exits) AS BIGINT) AS unpaired_events
FROM contributions
GROUP BY year, person_id
HAVING sum(visits) > 0 OR sum(events) - sum(visits) - sum(paired_exits) > 0
"""

VISITS_BY_ORGANIZATION_SQL = CLASSIFIED_LINES + r"""
, named AS (
    SELECT person_id, ts, direction,
           lower(regexp_replace(organization, '^[\p{Z}\x09-\x0D\x{85}]+|[\p{Z}\x09-\x0D\x{85}]+$', '', 'g')) AS name
    FROM attendance_events WHERE direction IN (-1, 1)
), moves AS (
    SELECT person_id, ts, direction, coalesce(min(name) FILTER (WHERE name <> ''), '') AS organization
    FROM named GROUP BY ALL
), ordered_moves AS (
    SELECT *,
        lead(ts) OVER (PARTITION BY person_id ORDER BY ts, direction) AS next_ts,
        lead(direction) OVER (PARTITION BY person_id ORDER BY ts, direction) AS next_dir
    FROM moves
)
SELECT CAST(year(ts) AS INTEGER) AS year, organization, count(*) AS visits,
       CAST(sum(date_diff('second', ts, next_ts)) AS DOUBLE) / 3600.0 AS hours
FROM ordered_moves
WHERE direction = -1 AND next_dir = 1
GROUP BY ALL
"""

PEOPLE_PER_YEAR_SQL = CLASSIFIED_LINES + """
SELECT year, count(DISTINCT person_id) AS people FROM attendance_fact_rows GROUP BY year
"""

PUBLICATION_IDS_PER_YEAR_SQL = CLASSIFIED_LINES + """
SELECT year, count(DISTINCT publication_id) AS publications
FROM publication_fact_rows GROUP BY year
"""

LOG_TEXT_LINES_SQL = """
WITH texts AS (
    SELECT 'attendance' AS log, line || chr(10) AS body FROM attendance_log
    UNION ALL
    SELECT 'publication' AS log, line || chr(10) AS body FROM publication_log
), pieces AS (
    SELECT log, string_split_regex(body, '\r\n|\r|\n') AS parts FROM texts
)
SELECT log, unnest(parts[1:len(parts) - 1]) AS value FROM pieces
"""

REPEATED_ROSTER_LISTINGS_SQL = """
SELECT person_id, count(*) AS listings,
       count(DISTINCT lower(trim(organization))) AS organizations,
       count(DISTINCT badge_kind) AS kinds
FROM campus_roster GROUP BY person_id HAVING count(*) > 1
"""

LANDING_DELAY_HISTOGRAM_SQL = CLASSIFIED_LINES + """
SELECT log,
       CAST(floor(epoch(landed_at) / 86400) AS INTEGER)
         - CAST(date_diff('day', DATE '1970-01-01', CAST(ts AS DATE)) AS INTEGER) AS delay_days,
       count(*) AS lines
FROM classified_lines WHERE reason IS NULL
GROUP BY 1, 2
"""

NORMALIZED_NAME = r"lower(regexp_replace(organization, '^[\p{Z}\x09-\x0D\x{85}]+|[\p{Z}\x09-\x0D\x{85}]+$', '', 'g'))"

NAMED_MOVES = CLASSIFIED_LINES + f"""
, named AS (
    SELECT person_id, ts, direction, {NORMALIZED_NAME} AS name
    FROM attendance_events WHERE direction IN (-1, 1)
), moves AS (
    SELECT person_id, ts, direction, coalesce(min(name) FILTER (WHERE name <> ''), '') AS organization
    FROM named GROUP BY ALL
)"""

ORGANIZATION_VISITS = NAMED_MOVES + """
, ordered_moves AS (
    SELECT *,
        lead(ts) OVER (PARTITION BY person_id ORDER BY ts, direction) AS next_ts,
        lead(direction) OVER (PARTITION BY person_id ORDER BY ts, direction) AS next_dir
    FROM moves
), visits AS (
    SELECT person_id, organization, ts AS entered, next_ts AS "left"
    FROM ordered_moves WHERE direction = -1 AND next_dir = 1 AND ts < next_ts
)"""

PEOPLE_ON_SITE_SQL = NAMED_MOVES + """
SELECT person_id, ts AS since, organization FROM moves
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY ts DESC, direction DESC) = 1 AND direction = -1
"""

# Between two changes the number stays, so the moments of change and midnights are enough.
MOST_VISITS_AT_ONCE_SQL = ORGANIZATION_VISITS + """
, changes AS (
    SELECT organization, entered AS moment, 1 AS change FROM visits
    UNION ALL SELECT organization, "left", -1 FROM visits
    UNION ALL SELECT DISTINCT organization, date_trunc('day', entered)::TIMESTAMP, 0 FROM visits
), running AS (
    SELECT DISTINCT organization, moment, sum(change) OVER (PARTITION BY organization ORDER BY moment) AS on_site
    FROM changes
), begun AS (
    SELECT DISTINCT organization, entered::DATE AS day FROM visits
)
SELECT running.organization, moment::DATE AS day, CAST(on_site AS BIGINT) AS peak, moment AS peak_at
FROM running JOIN begun ON begun.organization = running.organization AND day = moment::DATE
QUALIFY row_number() OVER (PARTITION BY running.organization, day ORDER BY on_site DESC, moment) = 1
"""

OVERLAPPING_VISITS_SQL = CLASSIFIED_LINES + f"""
, moves AS (
    SELECT DISTINCT person_id, ts, direction, {NORMALIZED_NAME} AS organization
    FROM attendance_events WHERE direction IN (-1, 1)
), ordered_moves AS (
    SELECT *,
        lead(ts) OVER (PARTITION BY person_id, organization ORDER BY ts, direction) AS next_ts,
        lead(direction) OVER (PARTITION BY person_id, organization ORDER BY ts, direction) AS next_dir
    FROM moves WHERE organization <> ''
), visits AS (
    SELECT person_id, organization, ts AS entered, next_ts AS "left"
    FROM ordered_moves WHERE direction = -1 AND next_dir = 1 AND ts < next_ts
)
SELECT a.person_id, a.organization AS organization_a, a.entered AS entry_a, a."left" AS exit_a,
       b.organization AS organization_b, b.entered AS entry_b, b."left" AS exit_b,
       date_diff('second', greatest(a.entered, b.entered), least(a."left", b."left")) AS overlap_seconds
FROM visits a JOIN visits b
  ON a.person_id = b.person_id AND a.organization < b.organization AND a.entered < b."left" AND b.entered < a."left"
"""

PUBLICATION_RECORDS_SQL = CLASSIFIED_LINES + f"""
, authorships AS (
    SELECT publication_id, ts,
           CASE WHEN regexp_full_match(person_id, '[+-]?[0-9]+')
                THEN coalesce(CAST(TRY_CAST(person_id AS INTEGER) AS VARCHAR), person_id)
                ELSE person_id END AS author,
           {NORMALIZED_NAME} AS name
    FROM publication_events
)
SELECT publication_id, min(ts) AS published,
       coalesce(list_sort(list(DISTINCT author) FILTER (WHERE author <> '')), []) AS authors,
       coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name <> '')), []) AS organizations
FROM authorships GROUP BY publication_id
"""

# One whole report for each day on which lines landed, cut into runs of equal rows.
REPORT_VERSIONS_SQL = CLASSIFIED_LINES + """
, landed AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER) AS day
    FROM classified_lines
), days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS place FROM (SELECT DISTINCT day FROM landed)
), moves AS (
    SELECT year(ts) AS year, person_int AS badge, hour(ts) * direction_int AS signed_hour, direction_int, min(day) AS day
    FROM landed WHERE log = 'attendance' AND reason IS NULL GROUP BY ALL
), authored AS (
    SELECT year(ts) AS year, person_text AS author_text, person_int AS badge, last_text, min(day) AS day
    FROM landed WHERE log = 'publication' AND reason IS NULL GROUP BY ALL
), hours_by_day AS (
    SELECT place, year, badge, sum(signed_hour) AS hours FROM days JOIN moves ON moves.day <= days.day GROUP BY ALL
), publications_by_day AS (
    SELECT place, year, author_text, badge, count(*) AS count_pub
    FROM days JOIN authored ON authored.day <= days.day GROUP BY ALL
), reports AS (
    SELECT coalesce(h.place, p.place) AS place, coalesce(h.year, p.year) AS year,
           coalesce(CAST(h.badge AS VARCHAR), p.author_text) AS person_id, author_text,
           coalesce(count_pub, 0) AS count_pub, coalesce(hours, 0) AS hours
    FROM hours_by_day h FULL JOIN publications_by_day p
      ON h.place = p.place AND h.year = p.year AND h.badge = p.badge
), runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY year, person_id, author_text, count_pub, hours ORDER BY place) AS run
    FROM reports
), versions AS (
    SELECT year, person_id, author_text, count_pub, hours, min(place) AS first_place, max(place) AS last_place
    FROM runs GROUP BY year, person_id, author_text, count_pub, hours, run
)
SELECT CAST(year AS INTEGER) AS year, person_id, author_text, CAST(count_pub AS BIGINT) AS count_pub,
       CAST(hours AS BIGINT) AS hours, f.day AS valid_from, t.day AS valid_to
FROM versions JOIN days f ON f.place = first_place LEFT JOIN days t ON t.place = last_place + 1
"""

PRESENCE_OF_MEMBERS_SQL = PAIRED_VISITS_SQL.replace("SELECT year, person_id,\n", ", visit_hours AS (SELECT year, person_id,\n", 1) + f""")
, members AS (
    SELECT DISTINCT person_id, {NORMALIZED_NAME} AS organization
    FROM campus_roster WHERE badge_kind IN ('staff', 'student')
), published AS (
    SELECT CAST(year(ts) AS INTEGER) AS year, person_int AS person_id, count(DISTINCT last_text) AS publications
    FROM classified_lines WHERE log = 'publication' AND reason IS NULL AND person_int IS NOT NULL GROUP BY ALL
), figures AS (
    SELECT year, person_id, coalesce(hours, 0) AS hours, coalesce(publications, 0) AS publications
    FROM visit_hours FULL JOIN published USING (year, person_id)
)
SELECT year, organization, count(*) AS people, sum(hours) AS hours, CAST(sum(publications) AS BIGINT) AS publications,
       CASE WHEN min(hours) < max(hours) AND min(publications) < max(publications)
            THEN corr(hours, publications) END AS correlation
FROM figures JOIN members USING (person_id) WHERE organization <> '' GROUP BY ALL
"""

# Of the digits beyond ASCII, the logs hold Arabic-Indic ones.
REPAIRED_LINES_SQL = CLASSIFIED_LINES + r"""
, reopened AS (
    SELECT log, line_id, reason, string_split(rtrim(regexp_extract(replace(rtrim(
        regexp_replace(line, '\[[^\]]*\]', '', 'g'), chr(10)), chr(10), ', '), '^[^\[\]]*', 0), '|'), '|') AS f
    FROM classified_lines WHERE reason IS NOT NULL
), loosened AS (
    SELECT *,
        regexp_extract(f[1], '^[\p{Z}\x09-\x0D\x{85}]*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?[\p{Z}\x09-\x0D\x{85}]*$',
            ['y', 'm', 'd', 'h', 'i', 's']) AS t,
        list_transform(f[3:4], lambda x: translate(
            regexp_replace(x, '^[\p{Z}\x09-\x0D\x{85}]+|[\p{Z}\x09-\x0D\x{85}]+$', '', 'g'), '٠١٢٣٤٥٦٧٨٩', '0123456789')) AS n
    FROM reopened WHERE len(f) >= 4
), numbered AS (
    SELECT *, TRY_CAST(t.y AS INTEGER) AS y, TRY_CAST(t.m AS INTEGER) AS m, TRY_CAST(t.d AS INTEGER) AS d,
        TRY_CAST(t.h AS INTEGER) AS h, TRY_CAST(t.i AS INTEGER) AS i, TRY_CAST(t.s AS INTEGER) AS s,
        CASE WHEN log = 'publication' THEN f[3:4]
             WHEN regexp_full_match(n[1], '[+-]?[0-9]+') AND regexp_full_match(n[2], '[+-]?[0-9]+')
                  AND TRY_CAST(n[1] AS INTEGER) IS NOT NULL AND TRY_CAST(n[2] AS INTEGER) IS NOT NULL
             THEN [CAST(TRY_CAST(n[1] AS INTEGER) AS VARCHAR), CAST(TRY_CAST(n[2] AS INTEGER) AS VARCHAR)] END AS ids
    FROM loosened
), timed AS (
    SELECT *, CAST(make_date(y, m, 1) AS TIMESTAMP) + to_days(least(d, day(last_day(make_date(y, m, 1)))) - 1)
              + to_hours(h) + to_minutes(i) + to_seconds(s) AS ts
    FROM numbered
    WHERE y >= 1 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
      AND ((h <= 23 AND i <= 59 AND s <= 59) OR (h = 24 AND i = 0 AND s = 0))
)
SELECT log, line_id, reason,
       array_to_string(list_concat([strftime(ts, '%Y-%m-%d %H:%M:%S'), f[2]], ids, f[5:]), '|') AS repaired
FROM timed WHERE ids IS NOT NULL
"""
