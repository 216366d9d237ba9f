"""Generate labelled training examples for the secret tagger from an unlabelled corpus.

Random strings in common credential formats are injected into lines of the corpus, along with hard
negatives that only resemble secrets. All values are synthetic and come from a seeded generator.
"""

import re
import string
import uuid
from collections.abc import Callable, Sequence
from random import Random

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Publicly documented key formats: prefix, alphabet and length.
_KEY_FORMATS = (
    ("AIza", _ALPHANUMERIC + "-_", 35),
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("hf_", string.ascii_letters, 34),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 50),
    ("", _ALPHANUMERIC, 24),
    ("", _ALPHANUMERIC, 32),
    ("", _ALPHANUMERIC + "+/", 40),
    ("", _ALPHANUMERIC + "+/", 64),
    ("", _HEX, 32),
    ("", _HEX, 40),
    ("", _HEX, 64),
    ("", _HEX.upper(), 32),
    ("", _HEX.upper(), 40),
)
_SECRET_NAMES = "api_key apikey auth_token client_secret db_pass key passphrase password pwd secret token"
_OTHER_NAMES = "build color contact date file host id name order path ref request_id url user version"
_ASSIGNMENTS = (
    '{} = "@"',
    "{}=@",
    "{}: @",
    '"{}": "@",',
    "{} = '@';",
    "the {} is @",
    "--{} @",
)
_PLACEHOLDERS = (
    "$VALUE ******** <value> None [SECRET] expired missing null required true"
)

Example = tuple[str, list[tuple[int, int]]]


def make_example(seed: int, words: Sequence[str]) -> Example:
    """Return a text built from ``words`` and injected values, and the spans of its secrets."""
    random = Random(seed)
    is_config_file = not words or random.random() < 0.25
    text, spans = "", []
    for _ in range(random.randint(1, 4)):
        start = random.randrange(len(words) + 1)
        if not is_config_file:
            text += "".join(
                f"{word} " for word in words[start : start + random.randint(0, 25)]
            )
        prefix, value, suffix, is_secret = _generate_injected_value(random)
        if is_secret:
            spans.append((len(text + prefix), len(text + prefix + value)))
        text += prefix + value + suffix
        text += (
            "\n"
            if is_config_file
            else random.choice([" ", " ", ", ", ". ", ".\n", "\n"])
        )
    return text, spans


def extract_non_secret_words(text: str) -> list[str]:
    """Return the words without digits or camel case, which are assumed not to be secrets."""
    return [word for word in text.split() if not re.search(r"\d|[a-z][A-Z]", word)]


def _generate_injected_value(random: Random) -> tuple[str, str, str, bool]:
    """Return a random value and its surrounding text as ``(prefix, value, suffix, is_secret)``."""
    generators: list[tuple[Callable[[Random], str], str, bool]] = [
        (_random_key, _SECRET_NAMES, True),
        (_random_key, "", True),
        (_random_password, _SECRET_NAMES, True),
        (_random_hard_negative, _OTHER_NAMES, False),
        (_random_hard_negative, "", False),
        (_random_hard_negative, "", False),
        (lambda random: random.choice(_PLACEHOLDERS.split()), _SECRET_NAMES, False),
    ]
    generate_value, names, is_secret = random.choice(generators)
    if names:
        name = random.choice([str.lower, str.lower, str.upper])(
            random.choice(names.split())
        )
        template = random.choice(_ASSIGNMENTS).format(name)
    else:
        template = random.choice(
            ["@", "@", "@", "(@)", '"@"', "Bearer @" if is_secret else "@"]
        )
    prefix, suffix = template.split("@")
    return prefix, generate_value(random), suffix, is_secret


def _random_string(random: Random, alphabet: str, length: int) -> str:
    return "".join(random.choices(alphabet, k=length))


def _random_key(random: Random) -> str:
    if random.random() < 0.05:
        return "eyJ" + ".".join(
            _random_string(random, _ALPHANUMERIC + "-_", n) for n in (33, 70, 43)
        )
    prefix, alphabet, length = random.choice(_KEY_FORMATS)
    return prefix + _random_string(random, alphabet, length)


def _random_password(random: Random) -> str:
    if random.random() < 0.5:
        return _random_string(random, _ALPHANUMERIC, random.randint(9, 20)) + str(
            random.randrange(10)
        )
    word = _random_string(random, string.ascii_lowercase, random.randint(5, 10))
    word = random.choice([word, word.title()])
    separator = random.choice(["", "", "_", "-"])
    return f"{word}{separator}{random.randrange(9999)}"


def _random_hard_negative(random: Random) -> str:
    def word() -> str:
        return _random_string(random, string.ascii_lowercase, random.randint(2, 11))

    def digits(length: int) -> str:
        return _random_string(random, string.digits, length)

    return random.choice(
        [
            f"{word()}.{digits(2)}@{word()}{digits(1)}.example.com",
            f"{word()}@example.org",
            ".".join(str(random.randrange(256)) for _ in range(4)),
            f"+1 ({digits(3)}) 555-{digits(4)}",
            digits(random.randint(1, 19)),
            str(uuid.UUID(int=random.getrandbits(128))),
            f"https://{word()}.example.com/{word()}/{digits(4)}?{word()}={word()}",
            f"/{word()}/{word()}_{digits(2)}.txt",
            f"20{digits(2)}-0{digits(1)}-1{digits(1)}T0{digits(1)}:3{digits(1)}:00Z",
            f"v{digits(1)}.{digits(2)}.{digits(1)}",
            word() + "".join(word().title() for _ in range(random.randint(1, 3))),
            word() + digits(random.randint(1, 3)),
            (word() + word() + word()).upper(),
            word() + word() + word(),
        ]
    )
