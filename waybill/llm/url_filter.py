"""Allow or block URLs by the longest matching rule, looked up in a broadcast trie.

The trie's edges are host labels from right to left, followed by path segments. A lookup follows one branch of labels
and, from each node on it, one branch of segments, so its cost is independent of the number of rules.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.columns import sanitize_utf8, text_or_empty, with_python_columns

ALLOW, BLOCK = "allow", "block"

# A node maps a host label, or a slash-prefixed path segment, to a child node. Rules that end at the node are stored
# under this key, indexed by the length and then the text of whatever follows the last slash in their path.
_RULES = None
_BYTES_PER_RULE = 16


def extract_url_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to a slash, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    return _lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1))


def extract_url_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    max_rule_bytes: int = 16 << 20,
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the best matching ``rule``, and its ``verdict``.

    ``rules_df`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its
    path is a prefix of the URL's path. The rule with the most characters takes precedence; ties go to the longer host,
    then to block. If no rule matches, ``rule`` is null and the verdict is ``default``. The size of the rules is checked
    before they are collected to the driver. Exceeding ``max_rule_bytes`` or an unknown verdict raises ``ValueError``.

    A null URL, or one without ``://``, has an empty host and path. A null host or path in a rule is treated as empty
    and matches everything. Duplicate rules count once. URLs are not truncated. Empty input produces an empty result.
    """
    host = _lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    rule_bytes = (
        rules_df.agg(
            F.sum(F.octet_length(F.concat(host, path)) + _BYTES_PER_RULE)
        ).first()[0]
        or 0
    )
    if rule_bytes > max_rule_bytes:
        raise ValueError(f"The rules take {rule_bytes} bytes, more than max_rule_bytes")
    broadcast_trie = pages_df.sparkSession.sparkContext.broadcast(
        build_trie(rules_df.select(host, path, "verdict").collect())
    )
    default_result = (None, _validate_verdict(default))

    def make_matcher() -> Callable[[list[str], list[str]], list[tuple]]:
        return lambda hosts, paths: [
            find_longest_matching_rule(broadcast_trie.value, *url) or default_result
            for url in zip(hosts, paths)
        ]

    parsed_df = pages_df.withColumns(
        {
            "host": extract_url_host(sanitize_utf8("url")),
            "path": extract_url_path(sanitize_utf8("url")),
        }
    )
    return with_python_columns(
        parsed_df,
        [F.col("host"), F.col("path")],
        "rule string, verdict string",
        make_matcher,
    )


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    trie: dict = {}
    for host, path, verdict in sorted(
        rules, key=lambda rule: _validate_verdict(rule[2]) == BLOCK
    ):
        *segments, last_segment = path.split("/")
        node = trie
        for edge in [
            *_reversed_host_labels(host),
            *(f"/{segment}" for segment in segments),
        ]:
            node = node.setdefault(edge, {})
        node.setdefault(_RULES, {}).setdefault(len(last_segment), {})[last_segment] = (
            host,
            path,
            verdict,
        )
    return trie


def find_longest_matching_rule(
    trie: dict, host: str, path: str
) -> tuple[str, str] | None:
    """Return the text and verdict of the longest matching rule, or ``None`` if no rule matches."""
    segments = path.split("/")
    matching_rules = [
        rules_by_prefix[segment[:length]]
        for host_node in _walk_trie(trie, _reversed_host_labels(host))
        for path_node, segment in zip(
            _walk_trie(host_node, (f"/{segment}" for segment in segments)), segments
        )
        for length, rules_by_prefix in path_node.get(_RULES, {}).items()
        if segment[:length] in rules_by_prefix
    ]
    if not matching_rules:
        return None
    rule_host, rule_path, verdict = max(
        matching_rules, key=lambda rule: (len(rule[0]) + len(rule[1]), len(rule[0]))
    )
    return rule_host + rule_path, verdict


def _walk_trie(node: dict, edges: Iterable[str]) -> Iterator[dict]:
    """Yield ``node`` and its descendants along ``edges``, stopping at the first missing edge."""
    yield node
    for edge in edges:
        if edge not in node:
            return
        yield (node := node[edge])


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _validate_verdict(verdict: str) -> str:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {verdict}")
    return verdict
