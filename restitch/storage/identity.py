"""Digests that identify sources and destinations. Secrets are excluded, so the digests are safe to persist."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from hashlib import sha256

_SECRET_KEYWORDS = r"password|passwd|pwd|secret|token|credential|jaas|(?:access|account|api|private)[._-]?key"
_SECRET_NAME_PATTERN = re.compile(_SECRET_KEYWORDS, re.IGNORECASE)
_INLINE_SECRET_PATTERN = re.compile(
    rf"(?:{_SECRET_KEYWORDS})=[^;&]*|:[^:/@]*(?=@)", re.IGNORECASE
)


def compute_config_digest(config: object) -> str:
    """Hash a JSON-serializable config without its secrets, so the digest is stable across credential rotation."""
    return sha256(
        json.dumps(_strip_secrets(config), sort_keys=True).encode()
    ).hexdigest()[:32]


def _strip_secrets(value: object) -> object:
    if isinstance(value, Mapping):
        return {
            key: _strip_secrets(item)
            for key, item in value.items()
            if not _SECRET_NAME_PATTERN.search(key)
        }
    if isinstance(value, (list, tuple)):
        return [_strip_secrets(item) for item in value]
    return _INLINE_SECRET_PATTERN.sub("", value) if isinstance(value, str) else value
