"""DuckDB SQL reference queries for ``tallyfit.plans.text``."""

WHITESPACE_CLASS = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
ALLOWED_INITIALS_SQL = "('a', 'c', 'f', 'g', 'h', 'j', 'm', 's', 'u')"

TOKENS_CTE = """tokens AS (
    SELECT *, lower(word[1]) AS initial
    FROM (
        SELECT line_id, logged_at, unnest(words) AS word, generate_subscripts(words, 1)::INT AS pos
        FROM (SELECT *, regexp_extract_all(line, '[a-zA-Z]+') AS words FROM text_lines)
    )
)"""

_DOCUMENT_WORDS_CTE = """words AS (
    SELECT doc_id, lang, lower(unnest(regexp_extract_all(text, '[a-zA-Z]+'))) AS word
    FROM documents
)"""

NON_BLANK_LINES = f"""
SELECT line_id, file_name, line FROM text_lines WHERE regexp_matches(line, '[^{WHITESPACE_CLASS}]')
"""

WORD_TOKENS = f"""
WITH {TOKENS_CTE} SELECT line_id, pos, word, initial, initial IN {ALLOWED_INITIALS_SQL} AS allowed FROM tokens
"""

WORD_INITIALS = f"WITH {TOKENS_CTE} SELECT line_id, pos, initial FROM tokens"

ALLOWED_WORDS = f"""
WITH {TOKENS_CTE} SELECT line_id, pos, word, initial FROM tokens WHERE initial IN {ALLOWED_INITIALS_SQL}
"""

INITIAL_COUNTS = f"""
WITH {_DOCUMENT_WORDS_CTE}
SELECT word[1] AS initial, count(*) AS n FROM words WHERE word[1] IN {ALLOWED_INITIALS_SQL} GROUP BY 1
"""

WORD_COUNTS = (
    f"WITH {_DOCUMENT_WORDS_CTE} SELECT word, count(*) AS n FROM words GROUP BY word"
)

TOP_WORDS_BY_INITIAL = f"""
WITH {TOKENS_CTE}, counts AS (
    SELECT initial, lower(word) AS word, count(*) AS n
    FROM tokens WHERE initial IN {ALLOWED_INITIALS_SQL} GROUP BY 1, 2
)
SELECT initial, (row_number() OVER (PARTITION BY initial ORDER BY n DESC, word DESC))::INT AS place,
    word, n, n / sum(n) OVER (PARTITION BY initial) AS share
FROM counts QUALIFY place <= 10
"""

TOP_WORD_PAIRS = f"""
WITH {TOKENS_CTE}, held AS (SELECT DISTINCT line_id, lower(word) AS word FROM tokens), counts AS (
    SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_lines
    FROM held a JOIN held b ON a.line_id = b.line_id AND a.word < b.word GROUP BY 1, 2
)
SELECT (row_number() OVER (ORDER BY n_lines DESC, word_a DESC, word_b DESC))::INT AS place, *
FROM counts QUALIFY place <= 100
"""

INITIAL_SHARES_BY_LANGUAGE = f"""
WITH {_DOCUMENT_WORDS_CTE}
SELECT lang, word[1] AS initial, count(*) AS n, count(DISTINCT doc_id) AS n_docs,
    count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM words GROUP BY 1, 2 QUALIFY initial IN {ALLOWED_INITIALS_SQL}
"""

# The exact counts that approx_vocabulary estimates.
EXACT_VOCABULARY = f"""
WITH {TOKENS_CTE}, dated AS (
    SELECT logged_at::DATE AS log_date, lower(word) AS word,
        min(logged_at::DATE) OVER (PARTITION BY lower(word)) AS first_date
    FROM tokens WHERE logged_at IS NOT NULL
), daily AS (
    SELECT log_date, count(*) AS n_words, count(DISTINCT word) AS n_day,
        count(DISTINCT word) FILTER (log_date = first_date) AS n_new
    FROM dated GROUP BY 1
)
SELECT log_date, n_words, n_day, (sum(n_new) OVER (ORDER BY log_date))::BIGINT AS n_running
FROM daily
"""
