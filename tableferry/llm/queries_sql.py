"""DuckDB reference SQL for the ``llm.queries`` results expressible in SQL, independent of the operators' algorithms."""

from collections.abc import Iterable

from tableferry.llm.url_filter import SOFT_TERMS, STRICT_TERMS

WORDS_OUTSIDE_REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS size
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)),
windows AS (
    SELECT *, sha256(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) AS content
    FROM words),
marked AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM (SELECT *, place + 34 <= size AND count(*) OVER (PARTITION BY content) > 1 AS is_repeated FROM windows))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def _matched_terms_sql(terms: Iterable[str]) -> str:
    normalized_url = (
        r"' ' || regexp_replace(lower(url_decode(url)), '[^\pL\pN]+', ' ', 'g') || ' '"
    )
    match_exprs = (
        f"if(regexp_matches({normalized_url}, '[ 0-9]{term}[ 0-9]'), '{term}', NULL)"
        for term in sorted(terms)
    )
    return f"list_filter([{', '.join(match_exprs)}], lambda term: term IS NOT NULL)"


URL_VERDICTS = f"""
WITH rules (decision, domain, prefix) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parsed AS (
    SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           {_matched_terms_sql(STRICT_TERMS)} AS strict_terms, {_matched_terms_sql(SOFT_TERMS)} AS soft_terms
    FROM pages),
weighed AS (
    SELECT *, coalesce(list_sum(list_transform(soft_terms, lambda term: (MAP {SOFT_TERMS})[term])), 0) AS weight
    FROM parsed)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(decision, if(len(strict_terms) > 0 OR len(soft_terms) > 1 AND weight >= 1, 'block', 'allow'))
           AS verdict,
       strict_terms, soft_terms, weight::DOUBLE AS soft_weight
FROM weighed LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

_BASE32_SHA1 = """array_to_string(list_transform(range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
    (('0x' || substr(sha1(payload), n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5) & 31) + 1]), '')"""

ARCHIVED_PAGES = f"""
SELECT page_id, strlen(payload) AS payload_bytes, {_BASE32_SHA1} AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first_id FROM pages)"""
