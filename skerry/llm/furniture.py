"""Tags, keywords and captions that commonly identify web page boilerplate, such as menus and adverts."""

from __future__ import annotations

import re

BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())

# Keywords matched against classes, ids, ARIA roles and custom element tag names.
BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adsense adslot adunit advert advertisement advertising adverts alert aside banner"
    " breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright"
    " dialog discussion disqus foot footer form gdpr header login masthead menu menubar modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply respond search share sharing"
    " side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Patterns for the full text of a comment section heading and of an advert label.
COMMENTS_CAPTION = re.compile(
    r"\d+ (?:comments?|repl(?:y|ies))|(?:readers?'? |user )?comments(?: \(\d+\))?:?|leave a (?:comment|reply)",
    re.IGNORECASE,
)
ADVERT_CAPTION = re.compile(
    r"(?:advertisement|sponsored(?: content| links?)?):?", re.IGNORECASE
)

_STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
_WORD_BOUNDARY = re.compile(r"\d*(?:[-_]+|$)")


def names_furniture(name: str) -> bool:
    """Return whether a lower-case name, such as ``top-menu``, contains a boilerplate keyword.

    State classes such as ``has-menu`` never match.
    """
    return not name.startswith(_STATE_PREFIXES) and not BOILERPLATE_WORDS.isdisjoint(
        _WORD_BOUNDARY.split(name)
    )
