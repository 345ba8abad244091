"""Quality bands by script: clean prose stays, random letters of the same script go. All texts are made up."""

import random

import pytest

from revtrail.llm.fertility import quality_rules
from tests.llm.rows import documents

PROSE = {
    "greek": "Το πρωί η Ελένη άνοιξε το παράθυρο και κοίταξε τη θάλασσα, που ήταν ήσυχη μετά από τρεις μέρες αέρα. Ο πατέρας της είχε ήδη κατέβει στο λιμάνι "
    "για να βοηθήσει τους ψαράδες με τα δίχτυα. Στην αγορά πουλούσαν φρέσκο ψωμί, ελιές και τυρί, και όλοι μιλούσαν για τη γιορτή του χωριού που θα γινόταν το Σάββατο.",
    "cyrillic": "Утром Анна открыла окно и посмотрела на реку, которая после дождя стала совсем широкой. Её брат уже ушёл в школу, а мать готовила завтрак "
    "и слушала новости по радио. В городе собирались построить новый мост, и соседи давно спорили о том, сколько он будет стоить и когда по нему можно будет ездить.",
    "semitic": "في الصباح فتحت ليلى النافذة ونظرت إلى البحر الذي كان هادئا بعد ثلاثة أيام من الرياح. كان والدها قد ذهب إلى الميناء ليساعد الصيادين في إصلاح الشباك. "
    "وفي السوق كان الناس يشترون الخبز والزيتون والجبن ويتحدثون عن الحفل الكبير الذي سيقام في القرية يوم السبت القادم.",
    "devanagari": "सुबह सीता ने खिड़की खोली और नदी की ओर देखा, जो बारिश के बाद बहुत चौड़ी हो गई थी। उसका भाई स्कूल जा चुका था और माँ रसोई में नाश्ता बना रही थी। "
    "शहर में एक नया पुल बनने वाला था और पड़ोसी कई दिनों से इस बात पर चर्चा कर रहे थे कि उस पर कितना पैसा खर्च होगा।",
    "thai": "ตอนเช้า มาลีเปิดหน้าต่างและมองออกไปที่แม่น้ำ ซึ่งกว้างขึ้นมากหลังจากฝนตก น้องชายของเธอไปโรงเรียนแล้ว ส่วนแม่กำลังทำอาหารเช้า และฟังข่าวจากวิทยุ "
    "ในเมืองกำลังจะสร้างสะพานใหม่ เพื่อนบ้านพูดคุยกันหลายวัน ว่าต้องใช้เงินเท่าไร และจะเปิดใช้เมื่อไร ทุกคนหวังว่า การเดินทางจะสะดวกขึ้น",
    "east_asian": "早上 小梅打开窗户， 看着下雨以后变宽的河。 她的弟弟已经去学校了， 妈妈在厨房里做早饭， 一边听收音机里的新闻。 城里准备建一座新的大桥， "
    "邻居们讨论了很多天， 想知道要花多少钱， 什么时候可以通车。 大家都希望 以后去市场 会更加方便。",
    "latin": "In the morning Anna opened the window and looked at the river, which had grown wide after the rain. Her brother had left for school already, and her mother "
    "was making breakfast while she listened to the news. The town wanted to build a new bridge, and the neighbours had argued for days about what it would cost.",
}
LETTERS = {
    "greek": (0x3B1, 0x3C9), "cyrillic": (0x430, 0x44F), "semitic": (0x627, 0x64A), "devanagari": (0x905, 0x939),
    "thai": (0xE01, 0xE2E), "east_asian": (0x4E00, 0x9FA5), "latin": (0x61, 0x7A),
}


def noise(first: int, last: int, words: int, seed: int = 3) -> str:
    own = random.Random(seed)
    return " ".join("".join(chr(own.randint(first, last)) for _ in range(5)) for _ in range(words))


@pytest.fixture(scope="module")
def verdicts(spark):
    texts = [PROSE[s] for s in PROSE] + [noise(*LETTERS[s], 80) for s in PROSE]
    judged = quality_rules(spark)
    return [r.r for r in documents(spark, texts).orderBy("doc_id").select(judged("text").alias("r")).collect()]


@pytest.mark.parametrize("place, script", enumerate(PROSE))
def test_prose_stays_and_random_letters_go(verdicts, place, script):
    prose, random_letters = verdicts[place], verdicts[place + len(PROSE)]
    assert (prose.script, random_letters.script) == (script, script)
    assert not prose.base_failed and not random_letters.base_failed
    assert prose.kept and not random_letters.kept


def test_short_texts_are_judged_too(spark):
    """Twelve words of signs alone, and twelve of prose."""
    own = random.Random(4)
    signs = " ".join("".join(own.choices("#$%&|<>*", k=5)) for _ in range(12))
    table = documents(spark, [signs, "The old bridge was closed for a week after the heavy rain."])
    judged = quality_rules(spark)
    assert [r.kept for r in table.orderBy("doc_id").select(judged("text")["kept"].alias("kept")).collect()] == [False, True]
