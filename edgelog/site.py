"""Site configuration and traffic classification rules used by the reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from edgelog.functions.text import matches_any_pattern

NOT_FOUND = 404


@dataclass(frozen=True)
class Site:
    """A site's domain and the patterns that classify its traffic.

    Patterns use ``%`` as a wildcard and ignore ASCII case. Each predicate takes a column
    name and evaluates to null where that column is null.
    """

    domain: str
    heartbeat_agents: tuple[str, ...] = ("%blackbox%",)
    probe_agents: tuple[str, ...] = ("%blackbox%", "%lychee%")
    # The misspelling is intentional: it identifies these bots.
    spoofed_agents: tuple[str, ...] = ("Mozlila%",)
    article_paths: tuple[str, ...] = ("%/writing/%/", "%/reading/%")
    feed_paths: tuple[str, ...] = ("%.xml",)
    ignored_error_paths: tuple[str, ...] = ("/wp%", "%.php")
    scan_paths: tuple[str, ...] = ("%.php", "/wp-%")

    @property
    def origin(self) -> str:
        """The site's URL origin (scheme and domain)."""
        return f"https://{self.domain}"

    def is_heartbeat(self, agent: str = "user_agent") -> Column:
        """Match the uptime monitor, whose periodic requests confirm log delivery."""
        return matches_any_pattern(agent, *self.heartbeat_agents)

    def is_probe(self, agent: str = "user_agent") -> Column:
        """Match the site's own monitors and link checkers."""
        return matches_any_pattern(agent, *self.probe_agents)

    def is_spoofed(self, agent: str = "user_agent") -> Column:
        """Match bots that spoof a browser user agent."""
        return matches_any_pattern(agent, *self.spoofed_agents)

    def is_genuine(self, agent: str = "user_agent") -> Column:
        """Match user agents that are neither probes nor spoofed."""
        return ~matches_any_pattern(agent, *self.probe_agents, *self.spoofed_agents)

    def is_article_or_feed(self, path: str = "url_path") -> Column:
        """Match paths in the article sections, including feeds."""
        return matches_any_pattern(path, *self.article_paths)

    def is_article(self, path: str = "url_path") -> Column:
        """Match article paths, excluding feeds."""
        return self.is_article_or_feed(path) & ~matches_any_pattern(
            path, *self.feed_paths
        )

    def is_scan_target(self, path: str = "url_path") -> Column:
        """Match paths requested only by vulnerability scanners."""
        return matches_any_pattern(path, *self.scan_paths)

    def is_ignored_error(self, path: str = "url_path") -> Column:
        """Match paths whose errors can be ignored as scanner noise."""
        return matches_any_pattern(path, *self.ignored_error_paths)

    def is_own(self, referer: str = "referer") -> Column:
        """Match referers that contain the site's domain at any position."""
        return matches_any_pattern(referer, f"%{self.domain}%")

    def is_outside(self, referer: str = "referer") -> Column:
        """Match non-empty referers that do not contain the site's domain."""
        return (col(referer) != "") & ~self.is_own(referer)
