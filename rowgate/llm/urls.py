"""URL parsing and manually defined host and path rules."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgate.functions.text import ascii_lower

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """Applies `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`. Empty if none."""
    return ascii_lower(_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, up to `?` or `#`. Empty if the URL is null or has no `://`."""
    return _part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Return sorted, distinct, lowercase alphabetic tokens prefixed `host:`, `path:` or `query:`."""

    def tokenize(group_idx: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_part(url, group_idx)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    parts = enumerate(("host", "path", "query"), start=1)
    return F.sort_array(
        F.array_distinct(F.concat(*(tokenize(*part) for part in parts)))
    )


def match_site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """Return the longest matching rule's `name` and `verdict`, or null. Ties go to the first."""
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name:string,verdict:string>"))


def _part(url: Column | str, group_idx: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_idx), F.lit(""))
