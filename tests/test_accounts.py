"""Linked customer accounts against a plain union of everything shared."""

import re
from collections import Counter

from retailmart.operators.accounts import linked_accounts
from retailmart.plans import queries

# made up for the test: a chain by email and phone, and contacts that link nothing
ROWS = [
    (5, "a@x.org", None), (3, " A@X.ORG ", "(555) 010-20"), (9, None, "5550 1020"), (1, "unknown", "12345"),
    (2, "unknown", "NA"), (4, "", "12345"), (9, "z@x.org", None), (7, "z@x.org", "0"), (7, "z@x.org", "0"),
]


def by_brute_force(rows):
    root = {i: i for i, *_ in rows}
    keys = {}
    for _ in root:
        for i, email, phone in rows:
            email, digits = (email or "").strip().lower(), re.sub("[^0-9]", "", phone or "")
            for key in ([email] if "@" in email else []) + ([digits] if len(digits) >= 7 else []):
                least = min(root[i], keys.get(key, root[i]))
                root[i] = keys[key] = least
    size = Counter(root.values())
    return {i: (g, size[g]) for i, g in root.items()}


def test_accounts_linked_by_contacts(spark):
    customers = spark.createDataFrame(ROWS, "customer_id long, email string, phone string")
    found = {r.customer_id: (r.group_id, r.accounts) for r in linked_accounts(customers).collect()}
    assert found == by_brute_force(ROWS)
    assert found[7] == (3, 4)


def test_accounts_of_the_sample(spark, sf001):
    found = queries.linked_customer_accounts(spark, sf001).collect()
    rows = [(r.customer_id, r.email, r.phone) for r in queries.clean_customers(spark, sf001).collect()]
    assert {r.customer_id: (r.group_id, r.accounts) for r in found} == by_brute_force(rows)
