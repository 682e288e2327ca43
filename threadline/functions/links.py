"""Outbound links of a Markdown post body.

A link is the http(s) target of an inline Markdown link ``[text](url)``:
the text may hold anything but a line break, the scheme is lower-case
``http://`` or ``https://``, and the URL is the shortest run of
non-white-space characters before a ``)``.  Bare URLs, relative links,
titled links and other schemes are not links.  Matches do not overlap and
are kept left to right with repeats.

The pattern has a second branch that consumes the rest of a line once no
link can start at a ``[``: if no match starts at one ``[``, none starts at a
later ``[`` of the same line, so skipping ahead changes no result but keeps
rows made of long runs of brackets from backtracking quadratically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Markdown inline link with an http(s) target.  The URL class excludes the
#: characters Python's ``str.isspace`` treats as white space: tab to CR,
#: the four information separators to space, NEL and every Unicode space,
#: line and paragraph separator (``\p{Z}``).
LINK_PATTERN = r"\[(?:[^\n]*?\]\((https?://[^\t-\r\x1c-\x20\x85\p{Z}]+?)\)|[^\n]*)"


def inner_urls(body: Column) -> Column:
    """Array of link targets in ``body``, or null when there are none."""
    found = F.array_remove(F.regexp_extract_all(body, F.lit(LINK_PATTERN), 1), "")
    return F.when(F.size(found) > 0, found)
