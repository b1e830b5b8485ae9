"""Classify URLs by host and path rules, falling back to a weighted vocabulary when no rule matches."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.frames import aggregate, lookup_join
from tableferry.functions.sql import ident, literal
from tableferry.llm.documents import text_or_empty
from tableferry.llm.tasks import WorkerCache
from tableferry.session import materialize

# A small default vocabulary; use ``Vocabulary.from_table`` to load a production one.
# A single strict term is enough to flag an adult, gambling, drug, piracy or spam site.
STRICT_TERMS = (
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "link farm",
    "porn",
    "porno",
    "spam farm",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
# Terms from the same categories that also have benign uses, weighted by signal strength.
SOFT_TERMS = {
    "ads": 0.6,
    "adult": 0.7,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "bonus": 0.4,
    "cams": 0.6,
    "cheap": 0.4,
    "click": 0.4,
    "crack": 0.6,
    "dating": 0.5,
    "escort": 0.7,
    "free": 0.3,
    "jackpot": 0.7,
    "loans": 0.5,
    "nude": 0.7,
    "payday": 0.6,
    "pills": 0.7,
    "poker": 0.7,
    "replica": 0.6,
    "sex": 0.7,
    "slots": 0.7,
    "spam": 0.6,
    "torrent": 0.7,
    "track": 0.4,
    "win": 0.4,
}

MAX_VOCABULARY_CHARS = 4_000_000

_WORD_SEPARATOR = re.compile(r"[\W_]+")


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule's verdict is allow or block, not {self.verdict!r}"
            )


@dataclass(frozen=True)
class Vocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it contains any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0

    def __post_init__(self):
        _check_vocabulary_size(
            sum(len(term) + 1 for term in (*self.strict, *self.soft))
        )

    @classmethod
    def from_table(cls, terms: DataFrame, **thresholds) -> "Vocabulary":
        """Load a vocabulary from ``term``, ``is_strict`` and ``weight`` columns, checking its size before collecting.

        Null or empty terms are ignored, and null weights default to 0. Duplicate terms use their strictest entry.
        """
        agg_exprs = (
            "coalesce(bool_or(is_strict), false) AS is_strict",
            "coalesce(max(double(weight)), 0) AS weight",
        )
        distinct_terms = materialize(
            aggregate(terms.filter("term != ''"), ["term"], *agg_exprs)
        )
        _check_vocabulary_size(
            distinct_terms.selectExpr("coalesce(sum(length(term) + 1), 0)").first()[0]
        )
        rows = list(zip(*distinct_terms.toArrow().to_pydict().values()))
        soft_weights = {
            term: weight for term, is_strict, weight in rows if not is_strict
        }
        return cls(
            [term for term, is_strict, _ in rows if is_strict],
            soft_weights,
            **thresholds,
        )


def _check_vocabulary_size(n_chars: int) -> None:
    if n_chars > MAX_VOCABULARY_CHARS:
        raise ValueError(
            f"a vocabulary is broadcast, and may have {MAX_VOCABULARY_CHARS} characters, not {n_chars}"
        )


DEFAULT_VOCABULARY = Vocabulary(STRICT_TERMS, SOFT_TERMS)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each row's URL as allowed or blocked.

    Returns the id, ``host``, ``path``, ``rule``, ``verdict``, ``strict_terms``, ``soft_terms`` and ``soft_weight``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. Both are empty
    if the URL is null or has no ``://``. The longest matching rule applies, and block takes precedence in a tie.

    If no rule matches, the vocabulary is matched against the full percent-decoded URL, ignoring case and treating
    punctuation as a word separator. A match must not be adjacent to a letter, so ``essex`` does not match ``sex``
    but ``casino24`` matches ``casino``. Rows are classified independently with no shuffle, at a cost linear in URL
    length. Other columns are ignored, and empty input returns no rows.

    A blocklist too large for one expression can be passed as a DataFrame with the ``UrlRule`` columns and is applied
    with a join. Rules with a null host or verdict are ignored, a null path defaults to ``/``, and duplicates are
    dropped.
    """
    url_expr = text_or_empty(url_column)
    host_expr, path_expr = (
        f"regexp_extract({url_expr}, '://([^/?#]*)([^?#]*)', {group})"
        for group in (1, 2)
    )
    parsed = pages.select(
        F.expr(f"{ident(id_column)} AS id"),
        F.expr(
            f"translate({host_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host"
        ),
        F.expr(f"{path_expr} AS path"),
        _match_terms(
            pages.sparkSession, F.expr(f"make_valid_utf8({url_expr})"), vocabulary
        ).alias("terms"),
    )
    if isinstance(rules, DataFrame):
        with_rules = lookup_join(
            parsed,
            _join_longest_matches(parsed.select("host", "path"), rules),
            ["host", "path"],
        )
    else:
        with_rules = parsed.selectExpr("*", f"{_longest_match_expr(rules)} AS fit")
    flattened = with_rules.selectExpr("*", "terms.*")
    soft_condition = f"size(soft_terms) >= {vocabulary.min_soft_terms} AND soft_weight >= {vocabulary.min_soft_weight}"
    return flattened.selectExpr(
        f"id AS {ident(id_column)}",
        "host",
        "path",
        "fit.rule",
        f"coalesce(fit.verdict, IF(size(strict_terms) > 0 OR {soft_condition}, 'block', 'allow')) AS verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def _longest_match_expr(rules: Sequence[UrlRule]) -> str:
    when_clauses = [
        f"""WHEN endswith(concat('.', host), {literal("." + rule.host.lower())})
            AND startswith(path, {literal(rule.path)})
            THEN named_struct('rule', {literal(rule.host + rule.path)}, 'verdict', {literal(rule.verdict)})"""
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule.host,
            ),
        )
    ]
    return (
        f"CASE {' '.join(when_clauses)} END"
        if rules
        else "CAST(NULL AS STRUCT<rule: STRING, verdict: STRING>)"
    )


def _join_longest_matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule as ``fit`` for each distinct host and path that has a match.

    Each path is expanded into prefixes of the lengths used by its domains' rules, then equi-joined on domain and
    prefix. This avoids a per-host cross product, regardless of how many pages and rules a host has.
    """
    normalized_rules = rules.selectExpr(
        "verdict", "lower(host) AS domain", "coalesce(path, '/') AS prefix"
    )
    rules = materialize(normalized_rules.dropna().distinct())
    max_labels, n_invalid = rules.selectExpr(
        "coalesce(max(regexp_count(domain, '[.]')), 0) + 1",
        "count_if(verdict NOT IN ('allow', 'block'))",
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rule(s) have a verdict other than allow or block"
        )
    lengths = aggregate(rules, ["domain"], "collect_set(length(prefix)) AS lengths")
    domains_expr = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    matched_urls = lookup_join(
        urls.selectExpr("*", f"explode({domains_expr}) AS domain"),
        lengths,
        ["domain"],
        "inner",
    )
    prefixes_expr = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    url_prefixes = matched_urls.selectExpr(
        "host", "path", "domain", f"explode({prefixes_expr}) AS prefix"
    )
    precedence = "struct(-length(domain || prefix), verdict != 'block', domain)"
    best_match_expr = (
        f"min_by(struct(domain || prefix AS rule, verdict), {precedence}) AS fit"
    )
    return aggregate(
        url_prefixes.join(rules, ["domain", "prefix"]),
        ["host", "path"],
        best_match_expr,
    )


def _normalize_text(text: str) -> str:
    return _WORD_SEPARATOR.sub(" ", text.casefold()).strip()


def _build_automaton(
    term_weights: list[tuple[str, float | None]],
) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton from (term, weight) pairs.

    Strict terms have a weight of None. If several terms normalize to the same string, the last one is kept.
    """
    automaton = ahocorasick.Automaton()
    for term, weight in term_weights:
        automaton.add_word(
            normalized := _normalize_text(term), (len(normalized), term, weight)
        )
    automaton.make_automaton()
    return automaton


def _match_terms(spark: SparkSession, url: Column, vocabulary: Vocabulary) -> Column:
    """Use Aho-Corasick to find each URL's sorted, distinct strict and soft terms and their total soft weight."""
    soft_items = sorted(vocabulary.soft.items(), key=lambda item: item[::-1])
    cache = WorkerCache(
        spark,
        [*soft_items, *((term, None) for term in sorted(vocabulary.strict))],
        _build_automaton,
    )
    terms_type = pa.list_(pa.string())
    result_type = pa.struct(
        {
            "strict_terms": terms_type,
            "soft_terms": terms_type,
            "soft_weight": pa.float64(),
        }
    )

    def match_url(
        automaton: ahocorasick.Automaton, raw_url: str
    ) -> tuple[list[str], list[str], float]:
        text = f" {_normalize_text(unquote(raw_url))} "
        matches = {
            term: weight
            for end, (length, term, weight) in (
                automaton.iter(text) if len(automaton) else ()
            )
            if not (text[end - length].isalpha() or text[end + 1].isalpha())
        }
        soft_terms = sorted(
            term for term, weight in matches.items() if weight is not None
        )
        return (
            sorted(matches.keys() - soft_terms),
            soft_terms,
            round(sum(map(matches.get, soft_terms), 0.0), 6),
        )

    @F.arrow_udf(
        "strict_terms ARRAY<STRING>, soft_terms ARRAY<STRING>, soft_weight DOUBLE"
    )
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = cache.local()
        for urls in batches:
            yield pa.array(
                [match_url(automaton, raw_url) for raw_url in urls.to_pylist()],
                result_type,
            )

    return find_terms(url)
