"""Column functions: identifiers, abstracts, keyword keys and tokens."""

from scholarsnap.functions.abstract import rebuild_abstract
from scholarsnap.functions.ids import (
    DOI_PREFIX,
    short_doi,
    short_id,
    short_id_list,
    short_key,
    strip_ws,
)
from scholarsnap.functions.keywords import (
    KEYWORD_MAX_LENGTH,
    cap_keyword,
    fold_keyword,
    keyword_length,
    search_key,
)
from scholarsnap.functions.text import tokens

__all__ = [
    "DOI_PREFIX",
    "KEYWORD_MAX_LENGTH",
    "cap_keyword",
    "fold_keyword",
    "keyword_length",
    "rebuild_abstract",
    "search_key",
    "short_doi",
    "short_id",
    "short_id_list",
    "short_key",
    "strip_ws",
    "tokens",
]
