"""DuckDB SQL for the tagged message queries."""

MESSAGES = """
WITH RECURSIVE complete AS (
    SELECT seq, tags, coalesce(array_to_string([e.tag || '=' || e.val FOR e IN tags], '|'), '') AS line
    FROM tagged_messages
    WHERE len([1 FOR e IN tags IF e.tag IS NULL OR e.val IS NULL]) = 0
), entries AS (
    SELECT seq, entry.tag AS tag, arg_max(entry.val, pos) AS val
    FROM (SELECT seq, unnest(tags) AS entry, generate_subscripts(tags, 1) AS pos FROM complete)
    GROUP BY ALL
), messages AS (
    SELECT *, [e.val FOR e IN tags IF e.tag = '49'][-1] AS sender,
           [e.val FOR e IN tags IF e.tag = '35'][-1] AS msg_type,
           if(msg_type = 'X', [e.val FOR e IN tags IF e.tag = '141'][-1], NULL) AS stores
    FROM complete
), answered AS (
    SELECT *,
           if(msg_type = 'P', coalesce(last(stores IGNORE NULLS) OVER sent, 'red alert'), NULL) AS lookup,
           if(msg_type = 'P', max(if(stores IS NULL, NULL, seq)) OVER sent, NULL) AS update_seq
    FROM messages WINDOW sent AS (PARTITION BY sender ORDER BY seq)
), writes AS (
    SELECT sender, seq, tag, val FROM messages JOIN entries USING (seq) WHERE msg_type = 'X'
), writes_and_defaults AS (
    SELECT * FROM writes UNION ALL SELECT DISTINCT sender, NULL, '141', 'red alert' FROM messages
)
"""

LOOKUP_LINES = f"{MESSAGES} SELECT seq, sender, msg_type, lookup, line FROM answered"

LOOKUPS = f"{MESSAGES} SELECT seq, sender, msg_type, lookup, update_seq FROM answered"

LINES_ACROSS_A_MOVE = f"""{MESSAGES}
SELECT seq, if(seq::HUGEINT * 2 <= (min(seq) OVER ())::HUGEINT + max(seq) OVER (), 1, 2) AS run_no,
       line IS NULL AS quarantined, lookup, line
FROM tagged_messages LEFT JOIN answered USING (seq)
"""

ENCODED_LINES = f"""{MESSAGES}
SELECT seq, line IS NULL AS rejected, line FROM tagged_messages LEFT JOIN complete USING (seq)
"""

ADDRESSED_MESSAGES = f"""{MESSAGES}
SELECT * FROM (SELECT seq, [e.val FOR e IN tags IF e.tag = '56'][-1] AS recipient, tags FROM complete)
WHERE recipient IN ('DESK01', 'DESK02', 'DESK05')
"""

CURRENT_TABLES = f"""{MESSAGES}
SELECT sender, tag, val, seq AS set_seq FROM writes_and_defaults
QUALIFY row_number() OVER (PARTITION BY sender, tag ORDER BY seq DESC NULLS LAST) = 1
"""

TABLES_AT_PROBES = f"""{MESSAGES}, spans AS (
    SELECT *, lead(seq) OVER (PARTITION BY sender, tag ORDER BY seq NULLS FIRST) AS next_seq
    FROM writes_and_defaults
)
SELECT probe.seq, probe.sender, count(*)::INT AS n_tags,
       string_agg(tag || '=' || val, '|' ORDER BY tag) AS table_line, max(spans.seq) AS update_seq
FROM messages AS probe
JOIN spans ON probe.sender IS NOT DISTINCT FROM spans.sender
          AND coalesce(spans.seq < probe.seq, true) AND coalesce(probe.seq < next_seq, true)
WHERE msg_type = 'P' GROUP BY probe.seq, probe.sender
"""

TABLE_HISTORY = f"""{MESSAGES}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY sender, tag ORDER BY seq)
              - row_number() OVER (PARTITION BY sender, tag, val ORDER BY seq) AS island
    FROM writes
)
SELECT sender, tag, min(seq) AS from_seq,
       lead(min(seq)) OVER (PARTITION BY sender, tag ORDER BY min(seq)) AS to_seq, val, count(*) AS writes
FROM islands GROUP BY sender, tag, val, island
"""

DISPATCH_SUMMARY = f"""{MESSAGES}
SELECT sender, count(*) FILTER (msg_type = 'X') AS updates, count(*) FILTER (msg_type = 'P') AS probes,
       count(*) - updates - probes AS passed,
       count(*) FILTER (msg_type = 'P' AND update_seq IS NULL) AS default_probes
FROM answered GROUP BY sender
"""

LINE_DAMAGE = f"""{MESSAGES}, tokens AS (
    SELECT seq, unnest(string_split(line, '|')) AS token,
           generate_subscripts(string_split(line, '|'), 1) AS pos
    FROM complete
), decoded AS (
    SELECT seq, split_part(token, '=', 1) AS tag, arg_max(substr(token, instr(token, '=') + 1), pos) AS val
    FROM tokens WHERE contains(token, '=') GROUP BY ALL
)
SELECT seq, tag, entries.val AS sent_val, decoded.val AS decoded_val
FROM entries FULL JOIN decoded USING (seq, tag) WHERE sent_val IS DISTINCT FROM decoded_val
"""

CHAIN_ROOTS = f"""{MESSAGES}, named AS (
    SELECT seq, sender, [e.val FOR e IN tags IF e.tag = '11'][-1] AS own,
           [e.val FOR e IN tags IF e.tag = '41'][-1] AS earlier
    FROM messages
), links AS (
    SELECT child.seq, max(candidate.seq) AS parent
    FROM named AS child
    LEFT JOIN named AS candidate ON candidate.sender IS NOT DISTINCT FROM child.sender
                                AND candidate.own = child.earlier AND candidate.seq < child.seq
    WHERE child.own IS NOT NULL GROUP BY child.seq
), chains AS (
    SELECT seq, seq AS root_seq, 0 AS depth FROM links WHERE parent IS NULL
    UNION ALL
    SELECT links.seq, root_seq, depth + 1 FROM links JOIN chains ON links.parent = chains.seq
)
SELECT * FROM chains
"""
