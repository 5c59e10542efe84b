"""Name screening against a comparison of all names, and of all places in all messages."""

import random
import re
import unicodedata
from collections import Counter

import pytest

from riskloom import schemas
from riskloom.plans import messages, name_screening
from riskloom.sources.tables import Tables

from .conftest import ODD, SF_MEDIUM, SF_SMALL


def key(name):
    return " ".join(sorted(w for w in re.split("[ \t\r\n]+", name.upper()) if w))


def one_edit(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def screened(customers, entries):
    keys = [(key(name), number) for number, name in entries]
    for customer, name in customers:
        own = key(name)
        hits = [(k == own, number) for k, number in keys if own and k and one_edit(own, k)]
        exact = [number for equal, number in hits if equal]
        if hits:
            yield customer, len(hits), len(exact), min(exact or [number for _, number in hits])


def table(spark, schema, rows):
    plain = {f.name: None for f in schema.fields}
    return spark.createDataFrame([{**plain, **row} for row in rows], schema)


def names(spark, customers, entries):
    return (table(spark, schemas.CUST_MASTER, [{"cif_key": k, "name": n} for k, n in customers]),
            table(spark, schemas.LIST_ENTRIES, [{"entry_no": k, "name": n, "deleted": False} for k, n in entries]))


@pytest.mark.parametrize("folder", [SF_MEDIUM, ODD])
def test_customers_equal_a_comparison_of_all_names(spark, folder):
    t = Tables(spark, folder)
    customers = [(r.cif_key, r.name) for r in t.cust_master.collect()]
    entries = [(r.entry_no, r.name) for r in t.list_entries.where("not deleted").collect()]
    found = name_screening.customer_name_screening_job(spark, folder).collect()
    assert found and sorted(map(tuple, found)) == sorted(screened(customers, entries))


def test_every_typing_error_is_found_at_any_length(spark):
    rnd = random.Random(4)
    customers, entries = [], []
    for number in range(400):
        name = "".join(rnd.choice("ABÉ ") for _ in range(rnd.choice([0, 5, 7, 8, 9, 20, 63, 64, 65, 66, 67, 130])))
        at = rnd.randint(0, len(name))
        edited = rnd.choice([name, name[:at] + "Z" + name[at:], name[:at] + name[at + 1:], name[:at] + "Z" + name[at + 1:],
                             name[:at] + "ZZ" + name[at:]])
        customers.append((str(number), name))
        entries.append((number, edited))
    found = name_screening.customer_name_screening(*names(spark, customers, entries)).collect()
    assert sorted(map(tuple, found)) == sorted(screened(customers, entries))


def test_case_order_and_spaces_of_names_do_not_matter(spark):
    entries = [(4, "miren kalo "), (2, "Mirren Kalo"), (9, "Kalo"), (5, "Miren Kalo Sr")]
    found = name_screening.customer_name_screening(*names(spark, [("C1", "KALO  Miren"), ("C2", "Kala"), ("C3", " ")], entries))
    assert [tuple(r) for r in found.collect()] == [("C1", 2, 1, 4)]


def words(text):
    """Runs of letters, marks and digits, in upper case."""
    spaced = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text)
    return tuple(w.upper() for w in spaced.split(" ") if w)


def found_in(accepted, entries):
    listed, first = Counter(), {}
    for number, name in entries:
        if sequence := words(name):
            listed[sequence] += 1
            first[sequence] = min(number, first.get(sequence, number))
    sizes = {len(s) for s in listed}
    for file, reference, message in accepted:
        text = words(message)
        held = {text[i:i + n] for n in sizes for i in range(len(text) - n + 1)} & set(listed)
        for sequence in held:
            yield file, reference, " ".join(sequence), listed[sequence], first[sequence]
        if not held:
            yield file, reference, None, 0, None


@pytest.mark.parametrize("folder", [SF_SMALL, ODD])
def test_messages_equal_a_search_at_every_place(spark, folder):
    t = Tables(spark, folder)
    accepted = [(r.file_name, r.reference_no, r.message) for r in
                messages.message_file_validation(t.message_files).where("status = 'accepted'").collect()]
    entries = [(r.entry_no, r.name) for r in t.list_entries.where("not deleted").collect()]
    found = name_screening.payment_message_screening_job(spark, folder).collect()
    assert sorted(map(tuple, found), key=str) == sorted(found_in(accepted, entries), key=str)


def test_names_are_found_across_lines_but_not_in_parts_of_words(spark):
    files = [("b_20260101_r1_1.txt", "/0012 MIREN\r\nKALO, of Old Quay-Street 9"), ("b_20260101_r2_1.txt", "miren KALOS"),
             ("b_20260101_r3_1.txt", "Old Quay Street"), ("bad.txt", "Miren Kalo")]
    entries = [(3, "Miren Kalo"), (2, "miren-kalo"), (7, "Kalo of"), (8, "Kalo of old quay street"), (9, "--"),
               (10, "old quay street 99")]
    found = name_screening.payment_message_screening(
        table(spark, schemas.MESSAGE_FILES, [{"file_name": f, "body": b} for f, b in files]),
        names(spark, [], entries)[1]).collect()
    assert sorted((r.reference_no, r.matched_name, r.entries, r.first_entry_no) for r in found if r.entries) == [
        ("r10", "KALO OF", 1, 7), ("r10", "KALO OF OLD QUAY STREET", 1, 8), ("r10", "MIREN KALO", 2, 2)]
    assert sorted(r.reference_no for r in found if not r.entries) == ["r20", "r30"]


def test_customers_meet_the_lists_without_copies_of_a_table(spark, capsys):
    name_screening.customer_name_screening(*names(spark, [("C1", "Miren Kalo")], [(1, "Mirren Kalo")])).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_messages_meet_the_lists_without_copies_of_a_table(spark, capsys):
    files = table(spark, schemas.MESSAGE_FILES, [{"file_name": "b_20260101_r1_1.txt", "body": "MIREN KALO"}])
    name_screening.payment_message_screening(files, names(spark, [], [(1, "Miren Kalo")])[1]).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
