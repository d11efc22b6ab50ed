"""Made-up credentials in the public formats of common services, as labelled examples."""

from __future__ import annotations

import random
import re
import string

HEX = "0123456789abcdef"
WORD = string.ascii_letters + string.digits
URL = WORD + "_-"
BASE64 = WORD + "+/"
# Fixed text with, in braces, a set of signs and how many of them follow.
FORMATS = {
    "github_token": ["ghp_{WORD:36}", "gho_{WORD:36}", "ghs_{WORD:36}", "github_pat_{WORD:22}_{WORD:59}"],
    "gitlab_token": ["glpat-{URL:20}"],
    "slack_token": ["xoxb-{DIGIT:12}-{DIGIT:12}-{WORD:24}", "xoxp-{DIGIT:12}-{DIGIT:12}-{DIGIT:12}-{HEX:32}"],
    "google_key": ["AIza{URL:35}"],
    "payment_key": ["sk_live_{WORD:24}", "rk_live_{WORD:24}", "sk_test_{WORD:24}"],
    "package_token": ["npm_{WORD:36}", "pypi-AgEIcHlwaS5vcmc{URL:70}"],
    "mail_key": ["SG.{URL:22}.{URL:43}"],
    "web_token": ["eyJ{URL:33}.eyJ{URL:60}.{URL:43}", "eyJ{URL:17}.eyJ{URL:36}.{URL:43}"],
    "random_key": ["{BASE64:40}", "{BASE64:43}=", "{BASE64:32}", "{URL:43}"],
}
SIGNS = {"HEX": HEX, "WORD": WORD, "URL": URL, "BASE64": BASE64, "DIGIT": string.digits}


def labelled_credentials(each: int = 300, seed: int = 1) -> dict[str, list[str]]:
    """``each`` made-up credentials of every label."""
    rng = random.Random(seed)

    def fill(match: re.Match) -> str:
        return "".join(rng.choices(SIGNS[match[1]], k=int(match[2])))

    return {label: [re.sub(r"\{(\w+):(\d+)\}", fill, rng.choice(forms)) for _ in range(each)] for label, forms in FORMATS.items()}
