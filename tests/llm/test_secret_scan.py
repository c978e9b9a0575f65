"""Tests for secret scanning. All credentials are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.secret_scan import find_secrets, with_secrets
from tests.llm import brute_force
from tests.llm.support import generate_text, table, with_clashing_columns

SECRET_LITERAL_CASES = {
    'dbPwd = "s3cr3t! value"': ["s3cr3t! value"],
    "self.client_secret: str = 'Zq9-made-up'": ["Zq9-made-up"],
    'var privateKey string = "made up 42"': ["made up 42"],
    "passphrase := `two\nlines 22`": ["two\nlines 22"],
    '{"accessKey": "madeUp12345", "region": "north-12345"}': ["madeUp12345"],
    'config[\'db.password\'] = "it\\"s-made-up"': ['it\\"s-made-up'],
    "export STORE_PASS=m4de-up+value": ["m4de-up+value"],
    "smtp:\n  credentials: m4de/up\n  port: 252525": ["m4de/up"],
    "'auth_token' => 'madeUp12345',": ["madeUp12345"],
    '#define SIGNING_KEY "madeUp12345"': ["madeUp12345"],
    "<db><password>made up 42</password></db>": ["made up 42"],
    '<add key="ApiKey" value="madeUp12345"/>': ["madeUp12345"],
    "- name: DB_PASSWORD\n  value: madeUp12345": ["madeUp12345"],
    'connection = "Server=db;Pwd=madeUp12345;Port=1"': ["madeUp12345"],
    'a = "madeUp12345"\nb = a\nunused = "other12345"\nconnect(pwd=b)': ["madeUp12345"],
    'head = "mad"; tail = "eUp12"; secretKey = head + "-" + tail': ["mad", "eUp12"],
    'pwd = "mad"\npwd += "eUp12"': ["mad", "eUp12"],
    'PART=madeUp12345\nDB_PASS="${PART}"': ["madeUp12345"],
    'pwd = os.getenv("DB_PWD", "madeUp12345")': ["madeUp12345"],
    'a = "madeUp12345"\na = read()\npwd = a': [],
    'pwd = os.getenv("DB_PWD_2")': [],
    "pwd = settings.database_pwd": [],
    'password_file = "/etc/app/pass.txt"; public_key = "madeUp12345"': [],
    'pwd = "changeme123"; pwd2 = "${FROM_ELSEWHERE}"; pwd3 = "********"': [],
    'if pwd == "madeUp12345": compass = "north-12345"': [],
    'sort_key = "created_at"; note: see https://example.com/a=b': [],
}
FRAGMENTS = [
    "token",
    "API_key",
    "apikey",
    "ſecret",
    "AKIA",
    "ABCD1234",
    "0123abcd",
    *"=: '\"\néx",
]
ADVERSARIAL_FRAGMENTS = [
    "a=",
    'a="',
    '"=" ',
    "a=a+a\n",
    'pwd+="x1"\n',
    "<a>",
    "a:",
    "a=`",
    "{a",
    "token ",
    "=",
]


@pytest.mark.parametrize("text", SECRET_LITERAL_CASES)
def test_flags_literals_that_flow_into_secret_identifiers(text):
    assert [
        text[span.start : span.end] for span in find_secrets(text) if not span.base
    ] == SECRET_LITERAL_CASES[text]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_base_spans_match_brute_force(text):
    assert [
        span[:3] for span in find_secrets(text) if span.base
    ] == brute_force.secret_spans(text)


@pytest.mark.parametrize("unit", ADVERSARIAL_FRAGMENTS)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets('a="madeUp12345"\n' + unit * 30_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [(1, None), (2, ""), (2, ""), (None, f"🙂{long_text} pwd='madeUp12345'")]
    docs = with_clashing_columns(table(spark, rows))
    scanned = with_secrets(docs)
    assert scanned.columns == docs.columns
    secret_spans = [
        [span[:3] for span in row.secrets] for row in scanned.sort("doc_id").collect()
    ]
    assert secret_spans == [
        [("literal", len(long_text) + 7, len(long_text) + 18)],
        [],
        [],
        [],
    ]
