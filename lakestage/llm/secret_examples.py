"""Synthetic credentials and hard negatives for training the secret tagger.

Real secrets are rare and should not be stored in a labelled dataset. Instead, random secrets are
injected into corpus passages and generated config files, alongside similar non-secret values.
"""

from random import Random
from string import ascii_letters, ascii_uppercase, digits
from typing import NamedTuple

_HEX = "0123456789abcdef"
_BASE62 = ascii_letters + digits
_SECRET_NAMES = (
    "password passwd pwd passphrase secret token apikey api_key access_key private_key "
    "client_secret auth_token db_pass credentials"
).split()
_NON_SECRET_NAMES = (
    "name user host port version path region timeout title id email url mode date build locale"
).split()
_WORDS = "amber river falcon maple winter garden copper harbor meadow lantern orbit cedar".split()
_TOKEN_PREFIXES = (
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-2048-",
    "AIza",
    "hf_",
    "npm_",
)
_ASSIGNMENT_TEMPLATES = (
    ("{}=", ""),
    ("{} = ", ""),
    ('{} = "', '"'),
    ("{}='", "'"),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("export {}=", ""),
    ("--{}=", ""),
)


class Example(NamedTuple):
    """A training text with the (start, end) span of each secret it contains."""

    text: str
    spans: tuple[tuple[int, int], ...] = ()

    def then(self, separator: str, other: "Example") -> "Example":
        offset = len(self.text) + len(separator)
        shifted_spans = tuple(
            (start + offset, end + offset) for start, end in other.spans
        )
        return Example(self.text + separator + other.text, self.spans + shifted_spans)


class ExampleGenerator:
    """Generates synthetic training examples, deterministically for a given seed."""

    def __init__(self, seed: int):
        self._random = Random(seed)

    def plant(self, passage: str) -> Example:
        """Insert a secret or a hard negative at a random word boundary in a clean passage."""
        words = passage.split(" ")
        split_at = self._random.randint(0, len(words))
        separator = self._random.choice("  \n")
        prefix = Example(" ".join(words[:split_at]))
        suffix = Example(" ".join(words[split_at:]))
        return prefix.then(separator, self._statement()).then(separator, suffix)

    def settings_file(self) -> Example:
        """Generate a short config file in which each line may contain a secret."""
        example = self._statement()
        for _ in range(self._random.randint(0, 6)):
            example = example.then("\n", self._statement())
        return example

    def _statement(self) -> Example:
        choice = self._random.choice
        if self._random.random() < 0.5:
            return Example(self._look_alike())
        url_prefix = (
            f"{choice(['postgres', 'mysql', 'https', 'redis'])}://{choice(_WORDS)}:"
        )
        (prefix, suffix), secret = choice(
            [
                (self._assignment(_SECRET_NAMES), self._token()),
                (self._assignment(_SECRET_NAMES), self._password()),
                (
                    self._assignment(_SECRET_NAMES),
                    choice([self._token, self._password])(),
                ),
                ((f"Authorization: {choice(['Bearer', 'Basic'])} ", ""), self._token()),
                (
                    (f"{choice(['the', 'my'])} {choice(_SECRET_NAMES)} is ", ""),
                    self._password(),
                ),
                (
                    (url_prefix, f"@{choice(_WORDS)}.example.org/{choice(_WORDS)}"),
                    self._password(),
                ),
                (("", choice(["", "", ",", "."])), self._token()),
            ]
        )
        return Example(
            prefix + secret + suffix, ((len(prefix), len(prefix) + len(secret)),)
        )

    def _assignment(self, names: list[str]) -> tuple[str, str]:
        prefix, suffix = self._random.choice(_ASSIGNMENT_TEMPLATES)
        name = self._random.choice(names)
        return prefix.format(self._random.choice([name, name, name.upper()])), suffix

    def _draw(self, alphabet: str, min_len: int, max_len: int) -> str:
        return "".join(
            self._random.choices(alphabet, k=self._random.randint(min_len, max_len))
        )

    def _token(self) -> str:
        choice, rand_str = self._random.choice, self._draw
        return choice(
            [
                rand_str(_HEX, 32, 64),
                rand_str(_BASE62, 20, 48),
                rand_str(_BASE62, 4, 8)
                + rand_str(_BASE62 + "+/", 20, 40)
                + choice(["", "=", "=="]),
                choice(_TOKEN_PREFIXES) + rand_str(_BASE62, 20, 40),
                "AKIA" + rand_str(ascii_uppercase + digits, 16, 16),
                ".".join(
                    [
                        "eyJ" + rand_str(_BASE62, 16, 40),
                        *(rand_str(_BASE62, 30, 60) for _ in "ab"),
                    ]
                ),
            ]
        )

    def _password(self) -> str:
        choice, rand_str = self._random.choice, self._draw
        base = choice([str.lower, str.title])(choice(_WORDS)) + choice(
            ["", "", "_", "-", choice(_WORDS)]
        )
        return choice([base + rand_str(digits, 1, 4), rand_str(_BASE62, 10, 18)])

    def _look_alike(self) -> str:
        choice = self._random.choice
        rand_str = self._draw
        randrange = self._random.randrange
        word, other_word = choice(_WORDS), choice(_WORDS)
        value = choice(
            [
                word,
                word + rand_str(digits, 1, 4),
                "".join(
                    [
                        word,
                        other_word.title(),
                        choice(_WORDS).title(),
                        choice(_WORDS).title(),
                    ]
                ),
                rand_str(digits, 2, 19),
                "-".join(rand_str(_HEX, size, size) for size in (8, 4, 4, 4, 12)),
                ".".join(str(randrange(256)) for _ in range(randrange(2, 5))),
                f"{word}.{randrange(9999)}@{other_word}{randrange(99)}.example.org",
                f"+{randrange(99)} ({randrange(999)}) {randrange(999)}-{randrange(9999)}",
                f"https://example.org/{word}/{rand_str(_HEX, 7, 10)}",
                f"{randrange(1990, 2030)}-{randrange(1, 13):02}-{randrange(1, 29):02}T08:30:00Z",
            ]
        )
        placeholder = choice(
            ["None", "null", "true", "****", f"${{{word.upper()}}}", f"<{word}>"]
        )
        return choice(
            [
                value,
                value,
                value.join(self._assignment(_NON_SECRET_NAMES)),
                value.join(self._assignment(_NON_SECRET_NAMES)),
                placeholder.join(self._assignment(_SECRET_NAMES)),
                f"the {choice(_SECRET_NAMES)} {choice(['is', 'was', 'of'])} {word}",
            ]
        )
