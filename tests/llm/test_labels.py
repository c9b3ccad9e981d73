import random

from sluice.llm import quality, toxicity


def test_quality_tells_junk_from_prose(spark):
    """Made-up words; junk has signs between them."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeioulnst") for _ in range(rng.randrange(2, 8)))
    prose = lambda: " ".join(word() for _ in range(150)) + "."
    junk = lambda: " | ".join(word() + "!!" for _ in range(150))
    rows = [(i, junk() if i % 2 else prose(), (i + 1) % 2) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int").selectExpr("*", "1 as weight", "0 as half")
    model = quality.learn(frame, frame.where("doc_id < 120"))
    out = quality.judge(frame.where("doc_id >= 120"), model).collect()
    assert sum((r.score > 0.5) == r.quality for r in out) >= 0.95 * len(out)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.judge(odd, model).collect())
    empty = quality.learn(frame, frame.limit(0))
    assert all(0 <= r.score <= 1 for r in quality.judge(odd, empty).collect())


def test_clauses_weigh_aim_denial_and_report():
    found = toxicity.ToxicityModel({"idiot": 2.0}).automaton()
    heaviest = lambda text: toxicity.clause_features(text, found)[2]
    assert heaviest("You are an idiot.") > heaviest("An idiot.") > heaviest("She said idiot.") > heaviest("He is not an idiot.") > 0
    assert heaviest("A kind word. You") == heaviest("superidiot") == heaviest("") == heaviest(None) == 0
    assert heaviest("IDIOTS!") == heaviest("idiot")


def test_threats_need_a_target():
    found = toxicity.ToxicityModel({"kill": 3.0, "idiot": 3.0, "git ": 3.0}).automaton()
    threat = lambda text: toxicity.clause_features(text, found)[3]
    assert threat("I will kill you") == threat("Dich will ich kill") > threat("He said: I will kill you") > threat("I will not kill you")
    assert threat("I will not kill you") > threat("kill the lights") > threat("You idiot") == 0
    heaviest = lambda text: toxicity.clause_features(text, found)[2]
    assert heaviest("I will kill you") > heaviest("an idiot") > heaviest("kill the lights")
    assert heaviest("a git!") == heaviest("git") == heaviest("idiot") and heaviest("github") == heaviest("digit") == 0


def test_short_words_are_learned_whole(spark):
    """Made-up words; "zub" marks the toxic texts, and "zubalo" is harmless."""
    rows = [(i, f"ena {'zub' if i % 2 else 'zubalo'} oma {i}", i % 2) for i in range(100)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(frame, frame)
    assert "zub " in model.stems and "zub" not in model.stems
    assert all((r.score > 0.5) == r.toxic for r in toxicity.judge(frame, model).collect())


def test_insults_are_learned_from_labels(spark):
    """Made-up words; "grumblat" with any ending marks the toxic texts."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeioulnst") for _ in range(rng.randrange(3, 9)))
    text = lambda toxic: " ".join(word() + " grumblat" * (toxic and k % 20 == 0) + rng.choice(["", "en", "."]) for k in range(80))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int").selectExpr("*", "'w' as stem", "0 as y", "1 as key")
    model = toxicity.learn(frame, frame.where("doc_id < 200"))
    out = toxicity.judge(frame.where("doc_id >= 200"), model).collect()
    assert sum((r.score > 0.5) == r.toxic for r in out) >= 0.95 * len(out)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.judge(odd, toxicity.learn(frame, frame.limit(0))).collect())
