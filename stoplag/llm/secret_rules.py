"""Secret detection rules."""

from __future__ import annotations

import hashlib
import json
from dataclasses import astuple, dataclass, replace


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on the leftmost, non-overlapping matches of a Java regex.

    ``group`` is the capture group holding the secret and must end where the match ends. Secrets
    shorter than ``min_length`` are ignored. A finding spans the secret, or the full match if
    ``whole_match`` is set. Every match must contain ``keyword``, which is used to prefilter texts.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so that any change triggers a rescan of all content."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials in publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"(?s)-----BEGIN ([A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?)-----.{16,16384}?-----END \1-----",
        "-----BEGIN ",
    ),
    SecretRule(
        "url_password", r"://[^\s:/@]{1,256}:([^\s/@]{1,256})(?=@)", "://", group=1
    ),
    SecretRule("bearer", r"\bBearer +([\w.~+/=-]+)", "Bearer ", group=1, min_length=20),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++", ".eyJ"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", "_"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("google", r"\bAIza[\w-]{35}", "AIza"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", "_live_"),
)

RULES = BASE_RULES + FORMAT_RULES

# Reports include an assignment's variable name in the span, whereas redaction must preserve it.
REPORT_RULES = tuple(replace(rule, whole_match=rule.kind == "assign") for rule in RULES)
