"""Surrogates keep formats, references and differences. All personal data here is made up."""

from __future__ import annotations

import re
from collections import defaultdict

from scorewise.llm import queries, surrogates

TEXTS = [
    "Mail ann.lee7@mail3.example.com or ann.lee7@mail3.example.com, not bob@mail3.example.com.",
    "Call +1 (266) 555-7228, or 266-555-7228; card 4665 4897 2034 2313 and 4665489720342313.",
    "Host 116.75.34.232&&& id 123-45-6789 and DE89 3704 0044 0532 0130 00",
    "Mr. John Smith met Frau Schmidt and Mrs Smith. госпожа Иванова пришла. Mr. Adam Smith",
    None, "", "nothing here 1.2.3 or 12", "a@b.co " * 2000, "a@b.co c@b.co d@b.co e@b.co f@b.co g@b.co h@b.co i@b.co " * 3,
]


def test_surrogates_of_made_up_texts(spark):
    rows = [(k, t, 7) for k, t in enumerate(TEXTS)] + [(0, TEXTS[0], 7), (None, TEXTS[2], 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kind int")
    out = surrogates.replace_personal_data(docs, "k1")
    assert out.columns == [*docs.columns, "n_replaced"] and out.count() == len(rows)
    got = {r.doc_id: r for r in out.collect()}
    first = re.findall(r"\S+@[\w.]+\w", got[0].text)
    assert first[0] == first[1] != first[2] and first[0].split("@")[1] == first[2].split("@")[1]
    assert re.fullmatch(r"[a-z]{3}\.[a-z]{3}\d@[a-z]{8}\.example", first[0])
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4}, or \d{3}-\d{3}-\d{4}; card \d{4} \d{4} \d{4} \d{4} and \d{16}\.", got[1].text)
    assert re.fullmatch(r"Host \d+\.\d+\.\d+\.\d+&&& id \d{3}-\d\d-\d{4} and DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d", got[2].text)
    names = re.fullmatch(r"Mr\. (\w+n) (\w+) met Frau (\w+) and Mrs (\w+)\. госпожа ([а-яА-Я]+) пришла\. Mr\. (\w+n) (\w+)", got[3].text)
    assert names[2] == names[4] == names[7] != names[3] and names[1] != names[6]
    assert (got[4].text, got[5].text, got[6].text) == (None, "", TEXTS[6]) and got[4].n_replaced == 0
    assert len(set(got[7].text.split())) == 1 and got[7].n_replaced == 2000
    assert len(set(got[8].text.split())) == 8 and got[7].text.split()[0] == got[8].text.split()[0]
    for old, new in zip(TEXTS[:4], (got[k].text for k in range(4))):
        assert not {w for w in re.findall(r"[\w.]+@[\w.]+|\d[\d.-]{6,}", old)} & set(new.split())
    assert surrogates.replace_personal_data(docs.limit(0), "k").count() == 0
    assert surrogates.replace_personal_data(docs, "k2").where("doc_id = 0").first().text != got[0].text


def test_surrogates_of_the_table_are_one_to_one(spark, sf01):
    docs = queries.table(spark, sf01, "documents")
    new = {r.doc_id: r.text for r in queries.documents_with_surrogates(spark, sf01).collect()}
    entity = re.compile(r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d{1,3}(?:\.\d{1,3}){3}\b")
    there, back, n = defaultdict(set), defaultdict(set), 0
    for r in docs.collect():
        if r.text is None:
            continue
        assert entity.sub("#", r.text) == entity.sub("#", new[r.doc_id])
        for a, b in zip(entity.findall(r.text), entity.findall(new[r.doc_id])):
            there[a].add(b), back[b].add(a)
            n += 1
    assert n > 20 and all(len(x) == 1 for x in [*there.values(), *back.values()]) and not there.keys() & back.keys()
