"""The secret scan against plain searches, and on long texts. All secrets are made up."""

from __future__ import annotations

import random
import re
import time

from keyflow.llm.secrets import find_secrets


def test_pattern_spans_equal_plain_searches():
    """Leftmost spans of each kind, found by trying every start in turn."""
    rng = random.Random(3)
    parts = ["password", "API-KEY", "api_key", "secret", '"', "'", ":", "=", " ", "AKIA", "Z9" * 8, "0af" * 6, "a1", "é", "\n", "x.y-z_/+="]
    tests = [("assign", r"""(?i:password|passwd|secret|token|apikey|api_key)["']?[ ]*[:=][ ]*["']?(?P<v>[A-Za-z0-9+/_.=-]+)""", 12),
             ("access", r"(?P<v>AKIA[A-Z0-9]+)", 18), ("hex", r"(?P<v>[0-9a-f]+)", 16)]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(40))
        want = []
        for kind, pattern, least in tests:
            at = 0
            while at < len(text):
                match = re.compile(pattern, re.ASCII).match(text, at)
                if match and len(match["v"]) >= least:
                    want.append((at, match.end(), kind))
                at = match.end() if match else at + 1
        assert sorted(s for s in find_secrets(text) if s[2] in ("assign", "access", "hex")) == sorted(want)


def test_long_key_of_blank_lines_takes_linear_time():
    started = time.monotonic()
    for filling in ("\n", " \n\t"):
        find_secrets(f"-----BEGIN PRIVATE KEY-----{filling * 3_000_000}-----END PRIVATE KEY-----")
    assert time.monotonic() - started < 30
