"""Synthetic training examples for the secret tagger.

Labelled real secrets are not available, so the tagger is trained on corpus passages injected with random credentials
and hard negatives. All injected values are synthetic, and none is a valid credential.
"""

from __future__ import annotations

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# In the templates below, <x:m-n> expands to m to n random characters from alphabet x, <w> to a word from the passage,
# and <W> to a capitalised word.
_ALPHABETS = {
    "a": ascii_letters + digits,
    "b": ascii_letters + digits + "+/",
    "s": ascii_letters + digits + "-_",
    "l": ascii_lowercase + digits,
    "u": ascii_uppercase + digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "d": digits,
    "p": "!#$%&*@",
    "x": ascii_lowercase,
}
# Values that are recognisable as secrets in any context.
_KEY_TEMPLATES = (
    "<a:24-64>",
    "<b:40-44>",
    "<b:30-86>==",
    "ghp_<a:36-36>",
    "glpat-<a:20-20>",
    "sk-<a:32-48>",
    "sk_live_<a:24-32>",
    "xoxb-<d:11-13>-<d:11-13>-<a:24-24>",
    "AIza<s:35-35>",
    "ASIA<u:16-16>",
    "eyJ<a:17-33>.eyJ<a:20-60>.<s:43-43>",
)
# Values that count as secrets only when preceded by a secret keyword.
_PASSWORD_TEMPLATES = ("<a:10-20>", "<l:12-32>", "<h:16-40>", "<H:32-40>")
_HUMAN_PASSWORD_TEMPLATES = (
    "<w><p:1-1><d:1-4>",
    "<W><d:2-4><p:1-1>",
    "<w><p:1-1><w><d:1-4>",
    "<l:6-12><p:1-1><l:1-4>",
)
# Code identifiers resemble keys in both length and mix of character classes.
_IDENTIFIER_TEMPLATES = (
    "<w><W><W><W><d:0-1>",
    "<w><W><W><W><W><W><d:0-2>",
    "<w><W><d:1-2><W><W><d:0-2><W>",
    "<W><W><W><W><W>",
)
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "key",
    "auth",
    "credential",
    "credentials",
    "api_key",
    "access_key",
    "private_key",
    "client_secret",
    "auth_token",
    "db_pass",
)
_HARD_NEGATIVE_TEMPLATES = (
    "<w>",
    "<w><w><w>",
    "<w>_<w>",
    "<w><d:1-4>",
    "<d:1-19>",
    "<d:13-19>",
    "<h:7-8>",
    "#<h:6-6>",
    "<x:30-90>",
    "<h:8-8>-<h:4-4>-<h:4-4>-<h:4-4>-<h:12-12>",
    "<d:1-3>.<d:1-3>.<d:1-3>.<d:1-3>",
    "<d:4-4>-<d:2-2>-<d:2-2>T<d:2-2>:<d:2-2>:<d:2-2>Z",
    "v<d:1-2>.<d:1-2>.<d:1-2>",
    "+<d:1-2> (<d:3-3>) <d:3-3>-<d:4-4>",
    "<w>.<d:1-4>@<w><d:0-2>.example.com",
    "https://<w>.example.org/<w>/<d:1-6>?<w>=<w>",
    "/<w>/<w>/<w><d:0-2>.<w>",
)
_NON_SECRET_NAMES = (
    "id",
    "name",
    "user",
    "host",
    "port",
    "version",
    "path",
    "url",
    "date",
    "email",
    "<w>",
)
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    "{}: {}",
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}",',
    "--{} {}",
    "{} is {}",
)
_WRAPPER_TEMPLATES = ("{}", "{}", "{}", "{}.", "{},", '"{}"', "({})")
_SPECIAL_CHARS = "!#$%&*?;|"
_VALUE_PLACEHOLDER = "\0"


def inject_secrets(passage: str, rng: Random) -> tuple[str, list[tuple[int, int]]]:
    """Insert up to three secrets or hard negatives between the passage's words, occasionally omitting the words.

    Returns the resulting text and the (start, end) span of each injected secret.
    """
    words = passage.split()
    vocabulary = [word for word in words if word.isalpha()] or ["example"]
    if rng.random() < 0.2:
        words = []
    segments: list[tuple[str, str | None]] = [(word, None) for word in words]
    for _ in range(rng.randrange(4)):
        segments.insert(
            rng.randint(0, len(segments)), _generate_insertion(vocabulary, rng)
        )

    text, spans = "", []
    for context, secret in segments:
        if secret:
            start = len(text) + context.index(_VALUE_PLACEHOLDER)
            spans.append((start, start + len(secret)))
        text += context.replace(_VALUE_PLACEHOLDER, secret or "") + " "
    return text, spans


def _generate_insertion(vocabulary: list[str], rng: Random) -> tuple[str, str | None]:
    """Return (text with a placeholder, secret) for a positive example, or (text, None) for a negative one."""

    def expand_match(match: re.Match) -> str:
        if match[0] == "<W>":
            return rng.choice(vocabulary).title()
        if not match[1]:
            return rng.choice((str.lower, str.lower, str.title))(rng.choice(vocabulary))
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    def generate_value(templates: tuple[str, ...]) -> str:
        return re.sub(r"<[wW]>|<(\w):(\d+)-(\d+)>", expand_match, rng.choice(templates))

    def make_assignment(names: tuple[str, ...]) -> str:
        return rng.choice(_ASSIGNMENT_TEMPLATES).format(
            rng.choice((str.lower, str.upper))(generate_value(names)),
            _VALUE_PLACEHOLDER,
        )

    standalone = rng.choice(_WRAPPER_TEMPLATES).format(_VALUE_PLACEHOLDER)
    context, templates, is_secret = rng.choice(
        [
            (
                make_assignment(_SECRET_NAMES),
                _KEY_TEMPLATES + 3 * _PASSWORD_TEMPLATES,
                True,
            ),
            (make_assignment(_SECRET_NAMES), _HUMAN_PASSWORD_TEMPLATES, True),
            (
                rng.choice(
                    [
                        standalone,
                        standalone,
                        make_assignment(_NON_SECRET_NAMES),
                        f"Authorization: Bearer {_VALUE_PLACEHOLDER}",
                    ]
                ),
                _KEY_TEMPLATES,
                True,
            ),
            (make_assignment(_NON_SECRET_NAMES), _HARD_NEGATIVE_TEMPLATES, False),
            (standalone, _HARD_NEGATIVE_TEMPLATES, False),
            (standalone, _HARD_NEGATIVE_TEMPLATES + _HUMAN_PASSWORD_TEMPLATES, False),
            (
                rng.choice([standalone, make_assignment(_NON_SECRET_NAMES)]),
                _IDENTIFIER_TEMPLATES,
                False,
            ),
            (make_assignment(_SECRET_NAMES), ("<w>",), False),
            (
                rng.choice(
                    [
                        make_assignment(_SECRET_NAMES),
                        f"{generate_value(_SECRET_NAMES)} {_VALUE_PLACEHOLDER}",
                    ]
                ),
                ("<w>", "<d:1-4>"),
                False,
            ),
        ]
    )
    context += rng.choice(_SPECIAL_CHARS) * rng.choice((0, 0, 0, 0, 1, 2, 3))
    if is_secret:
        return context, generate_value(templates)
    negative_text = context.replace(_VALUE_PLACEHOLDER, generate_value(templates))
    return negative_text.upper() if rng.random() < 0.15 else negative_text, None
