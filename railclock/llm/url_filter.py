"""URL filtering with explicit allow/block rules, falling back to a weighted vocabulary."""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.llm.expressions import text_or_empty
from railclock.llm.tasks import map_chunks, broadcast_with_code

ALLOW, BLOCK = "allow", "block"

# A URL is blocked once its distinct terms' weights sum to STRICT: one strict term or two soft ones.
STRICT, SOFT = 1.0, 0.5

# Terms that on their own indicate adult, gambling, pharmacy-spam or link-spam sites.
STRICT_TERMS = (
    "adult x",
    "bdsm",
    "camgirl",
    "camgirls",
    "cialis",
    "hentai",
    "keygen",
    "link farm",
    "live sex",
    "milf",
    "online casino",
    "payday loans",
    "porn",
    "porno",
    "sexcam",
    "spam farm",
    "viagra",
    "warez",
    "x rated",
    "xxx",
)

# Terms that are common on such sites and on advertising hosts, but also have legitimate uses.
SOFT_TERMS = (
    "ads",
    "adult",
    "affiliate",
    "bet",
    "bets",
    "betting",
    "bonus",
    "cams",
    "casino",
    "cheap",
    "click",
    "crack",
    "dating",
    "escort",
    "free",
    "gambling",
    "hookup",
    "jackpot",
    "loans",
    "lottery",
    "naked",
    "nude",
    "pharmacy",
    "pills",
    "poker",
    "popup",
    "replica",
    "roulette",
    "sex",
    "sexy",
    "slots",
    "spam",
    "torrent",
    "track",
    "tracker",
    "win",
)

VOCABULARY = dict.fromkeys(SOFT_TERMS, SOFT) | dict.fromkeys(STRICT_TERMS, STRICT)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SEPARATORS = re.compile(r"[\W_]+")
_VERDICT_SCHEMA = (
    "page_id long, host string, path string, rule string, verdict string, "
    "n_strict int, n_soft int, term_weight double, terms array<string>"
)


class UrlRule(NamedTuple):
    """An allow or block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule] = (),
    vocabulary: Mapping[str, float] = VOCABULARY,
) -> DataFrame:
    """Return a ``verdict`` and its reasons for each row's ``url``, in one scan with no shuffle.

    The longest matching ``rule`` applies; ties go to the longer host, then to the block rule. If no
    rule matches, a URL is blocked when the weights of its distinct ``terms`` sum to at least
    ``STRICT``. Terms match case-insensitively anywhere in the percent-decoded URL, but never inside
    a longer run of letters. All separators are normalized to a space.

    A URL that is null or has no ``://`` gets an empty host and path, and is classified by its
    terms. Each input row yields one output row, a null ``page_id`` stays null, and other columns
    are ignored.
    """
    broadcast_matchers = broadcast_with_code(
        pages.sparkSession, (_RuleIndex(rules), _TermMatcher(vocabulary))
    )

    def classify_chunk(chunk: pa.RecordBatch) -> dict:
        rule_index, term_matcher = broadcast_matchers.value
        columns = defaultdict(list, chunk.to_pydict())
        for url, host, path in zip(columns["url"], columns["host"], columns["path"]):
            rule, matches = rule_index.longest(host, path), term_matcher.weights(url)
            total_weight = sum(matches.values())
            term_verdict = BLOCK if total_weight >= STRICT else ALLOW
            columns["rule"].append(rule.host + rule.path if rule else None)
            columns["verdict"].append(rule.verdict if rule else term_verdict)
            columns["n_strict"].append(
                sum(weight >= STRICT for weight in matches.values())
            )
            columns["n_soft"].append(
                sum(weight < STRICT for weight in matches.values())
            )
            columns["term_weight"].append(total_weight)
            columns["terms"].append(sorted(matches))
        return columns

    url = text_or_empty("url")
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(
        "page_id", url.alias("url"), host.alias("host"), path.alias("path")
    )
    return map_chunks(parsed, classify_chunk, _VERDICT_SCHEMA, sized_by="url")


class _RuleIndex:
    """Rules indexed by host, so lookup cost is independent of the number of hosts."""

    def __init__(self, rules: Iterable[UrlRule]):
        self._by_host: dict[str, list[UrlRule]] = {}
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK) or not rule.host:
                raise ValueError(f"A rule needs a host and must allow or block: {rule}")
            self._by_host.setdefault(rule.host.lower(), []).append(rule)
        self._most_labels = max(
            (host.count(".") + 1 for host in self._by_host), default=0
        )

    def longest(self, host: str, path: str) -> UrlRule | None:
        labels = host.rsplit(".", self._most_labels)
        domains = (".".join(labels[i:]) for i in range(len(labels)))
        candidates = (
            rule for domain in domains for rule in self._by_host.get(domain, ())
        )
        return max(
            (rule for rule in candidates if path.startswith(rule.path)),
            key=lambda rule: (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict == BLOCK,
            ),
            default=None,
        )


class _TermMatcher:
    """An Aho-Corasick automaton that finds all vocabulary terms in one pass over a URL."""

    def __init__(self, vocabulary: Mapping[str, float]):
        self._weights = {
            _normalize_text(term).strip(): weight for term, weight in vocabulary.items()
        }
        if "" in self._weights:
            raise ValueError("A term needs a letter or a digit")
        self._automaton = ahocorasick.Automaton()
        for term in self._weights:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def weights(self, url: str) -> dict[str, float]:
        text = f" {_normalize_text(unquote(url))} "
        matches = self._automaton.iter(text) if self._weights else ()
        return {
            term: self._weights[term]
            for end, term in matches
            if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()
        }


def _normalize_text(text: str) -> str:
    return _SEPARATORS.sub(" ", text.casefold())
