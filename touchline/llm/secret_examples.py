"""Generate synthetic secrets and hard negatives to bootstrap a scanner before reviewed findings are available.

All values are randomly generated at call time. None are real credentials.
"""

import re
import string
import uuid
from collections.abc import Iterator, Sequence
from random import Random

from touchline.llm.secret_candidates import (
    ISSUER_PREFIXES,
    PLACEHOLDER_WORDS,
    SECRET_WORDS,
    Candidate,
    find_candidates,
)

_HEX = string.hexdigits[:16]
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE32 = string.ascii_uppercase + "234567"
_BASE64 = _ALPHANUMERIC + "+/"

# Variable names for secrets, identifiers and ordinary settings, followed by assignment templates.
_PASSWORD_NAMES = (
    "password password db_password passwd pwd db_pass passphrase adminPassword".split()
)
_KEY_NAMES = "token api_key apikey secret client_secret access_token secretKey auth credential".split()
_IDENTIFIER_NAMES = "commit sha1 sha256 md5 checksum digest hash etag uuid request_id revision public_key".split()
_SETTING_NAMES = "name title host user colour format mode path class note".split()
_ASSIGNMENT_FORMATS = (
    "{}={}",
    "{} = {}",
    "{}: {}",
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}"',
)
# Words commonly used in passwords and in code identifiers.
_COMMON_PASSWORD_WORDS = (
    "summer winter dragon monkey tiger coffee purple shadow master soccer flower cookie london welcome admin root "
    "letmein love sunshine super secret password qwerty rocket pepper orange little green castle"
).split()
_CODE_WORDS = (
    "self value name item index get set next parse read buffer size type node path file args config result default "
    "stream encoding handler match sort string context options current error"
).split()
# Templates for code and data values: {n} is a name, {w} a word, {x} a hexadecimal number and {d} a decimal number.
_CODE_VALUES = (
    *(
        "{n}",
        "{n}",
        "{n}.{n}",
        "{n}.{n}.{n}",
        "{n}({n})",
        "{n}.{n}()",
        "{n}[{d}]",
        "{n}({n}",
        "{n})",
        "{n}.{n})",
    ),
    *(
        "({n}",
        "[{n}]",
        "{n}+{d}",
        "{n}*{n}",
        "0x{x}",
        "0o{d}",
        "{d}.{d}",
        "-{d}e-{d}",
        "{{{n}}}",
        "%({n})s",
        "`{n}`",
    ),
)
_TEXT_VALUES = (
    *(
        "{n}",
        "{n}.{n}",
        "{w}-{w}",
        "{w}-{d}",
        "{n}.{w}{d}-{d}",
        "/{w}/{n}/{w}",
        "./{w}.{w}",
        "{w}/{w}-{w}+{w}",
    ),
    *(
        "{d}.{d}.{d}",
        "#{x}",
        "\\x{x}\\x{x}",
        "%s-%s.{w}",
        "--{w}-{w}",
        "^[{w}]+({n})$",
        "{w}@{w}.{w}",
        "{{{n}}}",
    ),
)
_LIVE_PATHS = (
    ".env",
    "config/settings.py",
    "deploy/production.yaml",
    "home/credentials",
)
_EXAMPLE_PATHS = (
    "tests/fixtures/login.py",
    "docs/readme.md",
    "examples/client.js",
    "package.lock",
)
_OTHER_PATHS = ("", "", "", "src/main.py", "forum/thread.html", "crawl")


def generate_labelled_example(
    rng: Random, vocabulary: Sequence[str]
) -> Iterator[tuple[Candidate, str, bool]]:
    """Generate a line padded with `vocabulary` words and yield `(candidate, path, is_secret)` for each candidate."""
    is_secret = rng.random() < 0.35
    likely_paths = _LIVE_PATHS if is_secret else _EXAMPLE_PATHS
    path = rng.choice(_OTHER_PATHS * 2 + _LIVE_PATHS + _EXAMPLE_PATHS + likely_paths)
    snippet, value = (
        _generate_secret(rng, vocabulary)
        if is_secret
        else _generate_hard_negative(rng, vocabulary)
    )
    prefix = " ".join(rng.choices(vocabulary, k=rng.randrange(4))) + " "
    noise = rng.choice(
        ["", "", "", "", ".", ",", rng.choice("!#$%*") * rng.randint(1, 3)]
    )
    line = (
        prefix
        + snippet
        + noise
        + " "
        + " ".join(rng.choices(vocabulary, k=rng.randrange(3)))
    )
    start = len(prefix) + snippet.rindex(value)
    for candidate in find_candidates(line):
        yield candidate, path, is_secret and candidate.start < start + len(
            value
        ) and start < candidate.stop


def _generate_secret(rng: Random, vocabulary: Sequence[str]) -> tuple[str, str]:
    match rng.choices(
        ["issued", "key", "password", "bearer", "address", "block"], [5, 6, 9, 1, 3, 1]
    )[0]:
        case "issued":
            prefix = rng.choice(ISSUER_PREFIXES + ISSUER_PREFIXES[:2] * 2)
            alphabet = rng.choice([_BASE32, string.ascii_uppercase])
            value = prefix + (
                _random_string(rng, alphabet, 16)
                if prefix.isupper()
                else _random_string(rng, _ALPHANUMERIC, 20, 90)
            )
            return (
                rng.choice(
                    [
                        value,
                        value,
                        _generate_assignment(rng, _KEY_NAMES + ["key_id"], value),
                    ]
                ),
                value,
            )
        case "key":
            value = _generate_token(rng)
            return _generate_assignment(rng, _KEY_NAMES, value), value
        case "password":
            value = _generate_password(rng, vocabulary)
            return _generate_assignment(rng, _PASSWORD_NAMES, value), value
        case "bearer":
            value = _generate_token(rng)
            return (
                f"{rng.choice(['Authorization: Bearer', 'token', 'secret key'])} {value}",
                value,
            )
        case "address":
            value = _generate_password(rng, vocabulary).replace("@", "!")
            return f"postgres://service:{value}@db.example.com/main", value
    body = "\n".join(
        _random_string(rng, _BASE64, 64) for _ in range(rng.randint(1, 12))
    )
    value = "\n".join(
        ["-----BEGIN PRIVATE KEY-----", body, "-----END PRIVATE KEY-----"]
    )
    return value, value


def _generate_hard_negative(rng: Random, vocabulary: Sequence[str]) -> tuple[str, str]:
    words = rng.choices(vocabulary, k=rng.randint(1, 5))
    kind_weights = {
        "identifier": 4,
        "stray": 4,
        "placeholder": 5,
        "address": 1,
        "words": 4,
        "code": 14,
        "number": 2,
    }
    match rng.choices(list(kind_weights), list(kind_weights.values()))[0]:
        case "code":
            return _generate_code(rng)
        case "identifier":
            value = rng.choice(
                [_generate_token(rng), str(uuid.UUID(int=rng.getrandbits(128)))]
            )
            snippets = (
                _generate_assignment(rng, _IDENTIFIER_NAMES, value),
                f"{rng.choice(_IDENTIFIER_NAMES)} {value}",
            )
            return rng.choice(snippets), value
        case "stray":
            secret_like_values = (
                _generate_token(rng),
                str(uuid.UUID(int=rng.getrandbits(128))),
                _generate_password(rng, vocabulary),
            )
            value = rng.choice(secret_like_values)
            return (
                rng.choice(
                    [
                        value,
                        _generate_assignment(rng, _SETTING_NAMES + _CODE_WORDS, value),
                    ]
                ),
                value,
            )
        case "placeholder":
            value = _generate_placeholder(
                rng, rng.choice([words[0][:12], *_CODE_WORDS[:3], "password"])
            )
            return _generate_assignment(rng, _KEY_NAMES + _PASSWORD_NAMES, value), value
        case "address":
            value = _generate_placeholder(rng, "password")
            return f"postgres://user:{value}@localhost/main", value
        case "words":
            convert_case = rng.choice([str.upper, str.upper, str.title, str.lower])
            value = rng.choice(["", "", "_", "-", "/"]).join(
                map(convert_case, words)
            ) + rng.choice(["", "", "2"])
            return (
                rng.choice(
                    [value, value, _generate_assignment(rng, _SETTING_NAMES, value)]
                ),
                value,
            )
    value = _random_string(rng, string.digits, 8, 24)
    return (
        rng.choice(
            [
                value,
                value,
                _generate_assignment(rng, _SETTING_NAMES + ["order", "version"], value),
            ]
        ),
        value,
    )


def _generate_password(rng: Random, vocabulary: Sequence[str]) -> str:
    """Return a password that looks either machine-generated or human-chosen."""
    if rng.random() < 0.4:
        alphabets = [
            _HEX,
            _HEX,
            string.digits,
            _ALPHANUMERIC,
            _ALPHANUMERIC + "!#$%*+?@",
        ]
        return _random_string(rng, rng.choice(alphabets), 8, 24)
    words = [
        rng.choice(rng.choice([_COMMON_PASSWORD_WORDS, vocabulary]))[:9]
        for _ in range(8)
    ]
    if rng.random() < 0.15:
        return rng.choice(["", "", "-"]).join(words)[: rng.randint(18, 40)]
    words = [rng.choice([str, str.title])(word) for word in words[: rng.randint(1, 3)]]
    words.insert(rng.choice([1, len(words)]), _random_string(rng, string.digits, 1, 4))
    password = "".join(words).translate(
        str.maketrans(*rng.choice([("", ""), ("", ""), ("aeio", "@310")]))
    )
    return password + rng.choice(["", "", "", "123", *"!#$?"])


def _generate_code(rng: Random) -> tuple[str, str]:
    """Generate a non-secret code snippet: an assignment, often to a name like `key` or `token`, or a bare identifier."""

    def render_field(match: re.Match) -> str:
        words = rng.choices(
            _CODE_WORDS + sorted(SECRET_WORDS), k=rng.choice([1, 1, 2, 2, 3, 4])
        )
        if match[1] == "n":
            snake = "_".join(words) + rng.choice([""] * 5 + ["2", "64"])
            camel = "".join(map(str.title, words))
            return rng.choice(
                [
                    snake,
                    snake,
                    f"_{snake}",
                    snake.upper(),
                    camel,
                    camel[0].lower() + camel[1:],
                ]
            )
        return {
            "w": words[0],
            "x": _random_string(rng, _HEX, 2, 8),
            "d": _random_string(rng, string.digits, 1, 4),
        }[match[1]]

    def render_template(template: str) -> str:
        return (
            re.sub(r"\{([nwxd])\}", render_field, template)
            .replace("{{", "{")
            .replace("}}", "}")
        )

    name = rng.choice(
        [
            render_template("{n}"),
            render_template("{n}"),
            "key",
            "token",
            "password",
            render_template("0x{x}"),
        ]
    )
    if rng.random() < 0.3:
        value = render_template(rng.choice(_TEXT_VALUES))
        return rng.choice(_ASSIGNMENT_FORMATS[3:]).format(name, value), value
    value = render_template(rng.choice(_CODE_VALUES))
    return (
        rng.choice([*_ASSIGNMENT_FORMATS[:3], "{}={},", "{} {}"]).format(name, value),
        value,
    )


def _generate_placeholder(rng: Random, word: str) -> str:
    name = rng.choice(_KEY_NAMES + _PASSWORD_NAMES)
    phrase = rng.choice("_-").join(
        [*rng.sample(sorted(PLACEHOLDER_WORDS), rng.randint(1, 2)), name]
    )
    masked = rng.choice("xX*0") * rng.randint(8, 40)
    references = [
        f"<{phrase}>",
        f"${{{name.upper()}}}",
        f"[{phrase.upper()}]",
        f"os.environ[{name}]",
        f"self.{name}",
    ]
    sequential_chars = rng.choice([string.digits * 3, string.ascii_lowercase])[
        : rng.randint(8, 26)
    ]
    masked_key = rng.choice(ISSUER_PREFIXES) + masked
    return rng.choice(
        [
            phrase,
            phrase.upper(),
            masked,
            masked_key,
            sequential_chars,
            word,
            *references,
        ]
    )


def _generate_token(rng: Random) -> str:
    return _random_string(
        rng, rng.choice([_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64]), 16, 64
    )


def _generate_assignment(rng: Random, names: Sequence[str], value: str) -> str:
    return rng.choice(_ASSIGNMENT_FORMATS).format(
        rng.choice([str, str, str.upper])(rng.choice(names)), value
    )


def _random_string(
    rng: Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )
