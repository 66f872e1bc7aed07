from hopwatch.llm.decontaminate import find_leaks

QUESTION = ("A farmer sells 12 apples to Anna for 3 dollars and then buys 12 pears from the old market near the river, "
            "how many pieces of fruit does the farmer have in the end?")


def test_verbatim_new_values_and_chance(spark, documents):
    new = QUESTION.replace("12", "45").replace("Anna", "Boris").replace("3 dollars", "8 dollars")
    clash = QUESTION.replace("12 apples", "45 apples").replace("12 pears", "46 pears")
    texts = ["Some words before. " + QUESTION + " And after.", "So: " + new, clash, "nothing of the kind here at all",
             None, "", QUESTION.upper(), " ".join(QUESTION.split()[:12])]
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short"), (10, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in find_leaks(documents(texts), items).collect()}
    assert set(found) == {0, 1, 6}
    assert found[0]["verbatim"] and not found[1]["verbatim"]
    assert found[0]["item_id"] == 7 and found[0]["share"] > 0.8


def test_long_text_with_two_copies(spark, documents):
    new = QUESTION.replace("12", "45")
    filler = " ".join(f"word{k} follows" for k in range(20_000))
    items = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    out = find_leaks(documents([f"{QUESTION} {filler} {new}", filler]), items).collect()
    assert [r["doc_id"] for r in out] == [0]


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    assert find_leaks(documents([]), items).count() == 0
    assert find_leaks(documents([QUESTION]), items.limit(0)).count() == 0


def test_names_at_the_start_of_sentences_and_letter_case(spark, documents):
    item = "Tom has 5 apples. Tom buys 3 more at the market. How many apples does Tom have now?"
    texts = [item, item.replace("5", "7"), item.replace("Tom", "Anna").replace("5", "9"), item.lower(), item.upper(),
             item.replace(" ", "\n"), "Tom went home. " + item, "How many apples does one buy at the market? More than 5."]
    found = {r["doc_id"]: r["verbatim"] for r in
             find_leaks(documents(texts), spark.createDataFrame([(1, item)], "item_id int, text string")).collect()}
    assert found == {0: True, 1: False, 2: False, 3: True, 4: True, 5: True, 6: True}
