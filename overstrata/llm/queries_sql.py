"""DuckDB reference SQL for tests on small tables. Covers only the query logic SQL can express."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _word_windows_sql(window_size: int) -> str:
    return f"""
split AS (SELECT doc_id, text, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM placed
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {window_size})"""


# Water-filling allocation: a source is capped (is_full) if the total allocation stays within the
# budget at the level where that source reaches its cap.
MIX_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 1.5 * sum(sum(size)) OVER () AS budget,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
judged AS (
    SELECT *, budget >= (
        SELECT sum(least(2 * other.source_size, other.weight * 2 * own.source_size / own.weight))
        FROM sources other) AS is_full
    FROM sources own),
targets AS (
    SELECT source, source_size, if(is_full, 2 * source_size,
        weight * (budget - sum(if(is_full, 2 * source_size, 0)) OVER ())
            / sum(if(is_full, 0, weight)) OVER ())::DOUBLE AS target
    FROM judged)
SELECT doc_id, size, source_size, target
FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source"""

URL_RULE_MATCHES = """
WITH rules(suffix, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(suffix || prefix, len(suffix || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
GROUP BY ALL"""

TEXT_STATISTICS = rf"""
WITH {_word_windows_sql(3)},
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) t(step)
    GROUP BY doc_id),
lined AS (
    SELECT *, list_filter(string_split(coalesce(text, ''), chr(10)),
        lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM split)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum(list_transform(words, lambda word: length(word))), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH {_word_windows_sql(20)},
later AS (FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, place + step AS place FROM later, range(20) t(step)),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed,
    sha256(coalesce(joined, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

EMBEDDING_LINKS = """
SELECT a.vec_id, count(b.vec_id) AS n_links
FROM embeddings a LEFT JOIN embeddings b ON a.label = b.label AND a.vec_id != b.vec_id
    AND list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.93
GROUP BY a.vec_id"""
