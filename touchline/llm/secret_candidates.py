"""Find candidate secrets and extract the features a random forest uses to classify them."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

# Credential prefixes of well-known issuers, plus the JSON Web Token prefix.
ISSUER_PREFIXES = (
    *("AKIA", "ASIA", "AIza", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-"),
    *("xoxb-", "xoxp-", "sk_live_", "rk_live_", "sk-", "hf_", "npm_", "eyJ"),
)
# Keywords that indicate a password, another kind of secret, a harmless identifier or a placeholder.
PASSWORD_WORDS = frozenset("password passwd pwd pass passphrase".split())
KEY_WORDS = frozenset("secret token key apikey bearer credential auth".split())
SECRET_WORDS = PASSWORD_WORDS | KEY_WORDS
IDENTIFIER_WORDS = frozenset(
    "commit sha md checksum digest hash etag uuid id revision version public order".split()
)
PLACEHOLDER_WORDS = frozenset(
    "your here example sample dummy change changeme placeholder redacted insert test".split()
)
# Path keywords that indicate example files or live configuration.
EXAMPLE_PATH_WORDS = frozenset(
    "test tests example examples sample samples docs fixtures readme lock".split()
)
SETTINGS_PATH_WORDS = frozenset(
    "env config settings credentials secrets deploy prod production".split()
)

CONTEXT_CHARACTERS = 48
KINDS = ("private_key", "url_password", "quoted", "assigned", "token")

# Matches every text that contains a candidate, and is much cheaper than the full pattern.
CANDIDATE_PREFILTER_PATTERN = r"[=:]|[A-Za-z0-9+/_-][0-9A-Z]"
_CANDIDATE_PATTERN = re.compile(
    r"""
      (?P<private_key> -----BEGIN[A-Z ]{1,20}PRIVATE[ ]KEY[A-Z ]{0,8}-----
        (?: (?:(?!-----)[\s\S])* -----END[A-Z ]{1,40}----- | (?:\s+[A-Za-z0-9+/=]{16,})+ ))
    | ://[^\s:/@]{0,128}: (?P<url_password> [^\s/@]+) @
    | [=:][ \t]* (?: ["'] (?![a-z+]{2,16}://) (?P<quoted> [^\s"']{6,}) ["']
                   | (?!//) (?P<assigned> [^\s"',;&=:]{6,} ={0,2}) (?![^\s"',;&]) )
    | (?<![\w+/-]) (?=[A-Za-z0-9+/_-]{16}) (?=.[a-z+/_-]*[0-9A-Z])
      (?P<token> [A-Za-z0-9+/_-]+ (?:\.[A-Za-z0-9_-]{8,})* (?:={1,2}(?![\w"']))?) (?![\w+/-]|=[\w"'])
    """,
    re.VERBOSE,
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]+?(?=PASSWORD)|[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Patterns for variable references, identifiers, code fragments, numbers, paths and single words, in that order.
_SHAPE_PATTERNS = (
    re.compile(r"\$\{?[A-Za-z_]+\}?|<.*>|\{.*\}|%\w+%|\[.*\]"),
    re.compile(
        r"[A-Za-z]*+(?:[_.]++[A-Za-z]++[0-9]{0,3})++_*|[a-z]++(?:[A-Z][a-z]{2,}+)++"
    ),
    re.compile(r".*?(?:[()\[\]{}\\`]|%[sdr]).*"),
    re.compile(r"[-+]?(?:0[xob][0-9A-Fa-f_]{1,16}|[0-9][0-9_.e+-]*)"),
    re.compile(r"[./~].*"),
    re.compile(r"[A-Za-z][a-z]*[.!?]?"),
)


class Candidate(NamedTuple):
    """A potential secret `value` at code point offsets `start` to `stop`, with its same-line context."""

    start: int
    stop: int
    kind: str
    value: str
    before: str
    after: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield private key blocks, URL passwords, assigned values, and long tokens with digits or internal capitals.

    The pattern deliberately favours recall and relies on the classifier to filter out false positives.
    """
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, stop = match.span(match.lastgroup)
        before = text[max(0, start - CONTEXT_CHARACTERS) : start].rpartition("\n")[2]
        after = text[stop : stop + CONTEXT_CHARACTERS].partition("\n")[0]
        yield Candidate(
            start, stop, match.lastgroup, match[match.lastgroup], before, after
        )


class FeatureExtractor:
    """Extract a candidate's length, character transition, dictionary coverage, path and context features."""

    def __init__(self, dictionary: Iterable[str]):
        self._dictionary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in {*dictionary, *SECRET_WORDS, *IDENTIFIER_WORDS, *PLACEHOLDER_WORDS}:
            if len(word) >= 4:
                self._dictionary.add_word(word)
        self._dictionary.make_automaton()

    def __call__(
        self, kind: str, value: str, before: str, after: str, path: str
    ) -> list[float]:
        length = max(len(value), 1)
        char_classes = [_character_class(character) for character in value]
        code_point_deltas = [
            ord(second) - ord(first) for first, second in pairwise(value)
        ]
        entropy = -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        )
        words_before = _words(before)
        words_after = _words(after)
        path_words = set(_words(path))
        return [
            float(feature)
            for feature in (
                len(value),
                *[kind == known_kind for known_kind in KINDS],
                value.startswith(ISSUER_PREFIXES),
                *[pattern.fullmatch(value) is not None for pattern in _SHAPE_PATTERNS],
                value.lower().rstrip("s.") in SECRET_WORDS,
                before.rstrip("\"' =:")[-2:].isupper(),
                before.endswith("= "),
                after.startswith(","),
                len(PASSWORD_WORDS.intersection(words_before[-1:])),
                *[char_classes.count(char_class) / length for char_class in "aA0."],
                sum(first != second for first, second in pairwise(char_classes))
                / length,
                code_point_deltas.count(0) / length,
                code_point_deltas.count(1) / length,
                entropy,
                self._coverage(value.lower()),
                len(PLACEHOLDER_WORDS.intersection(_words(value))),
                len(path_words & EXAMPLE_PATH_WORDS),
                len(path_words & SETTINGS_PATH_WORDS),
                *[
                    len(keywords.intersection(context_words))
                    for keywords in (SECRET_WORDS, IDENTIFIER_WORDS)
                    for context_words in (
                        words_before[-1:],
                        words_before[-3:],
                        words_after[:2],
                    )
                ],
            )
        ]

    def _coverage(self, value: str) -> float:
        covered_indices = {
            index
            for end, length in self._dictionary.iter(value)
            for index in range(end, end - length, -1)
        }
        return len(covered_indices) / max(len(value), 1)


def _character_class(character: str) -> str:
    return (
        "a"
        if character.islower()
        else "A" if character.isupper() else "0" if character.isdigit() else "."
    )


def _words(text: str) -> list[str]:
    return [part.lower() for part in _NAME_PART_PATTERN.findall(text)]
