"""Clean texts in several scripts pass, and poor ones are caught. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from litlake.llm import quality

WORDS = {
    "English": "the river runs along a green valley and people walk there every day with their dogs while old boats wait for wind",
    "Arabic": "الكتاب المدرسة البيت الطريق الولد البنت المدينة السوق الشمس القمر في من على إلى كان يمشي الصباح المساء الماء الخبز",
    "Hindi": "नदी के किनारे एक पुराना गाँव है जहाँ लोग हर सुबह चाय पीते हैं और बच्चे स्कूल जाते समय गीत गाते",
    "Russian": "сельскохозяйственные производители заинтересованы международном сотрудничестве правительственные представители рассматривают возможности дополнительного финансирования исследовательских университетов",
    "Chinese": "河流 沿着 绿色 山谷 人们 每天 早上 喝茶 孩子 学校 唱歌 城市 市场 太阳 月亮 走路 老师 朋友 工作 音乐",
    "Japanese": "川 沿い 緑 谷 人々 毎日 朝 お茶 子ども 学校 歌 町 市場 太陽 月 歩く 先生 友だち 仕事 音楽 です ます",
    "Thai": "แม่น้ำ ไหล ผ่าน หุบเขา สีเขียว ผู้คน เดิน ทุกวัน เช้า ดื่ม ชา เด็ก โรงเรียน ร้องเพลง เมือง ตลาด ดวงอาทิตย์ เพื่อน งาน",
}
UNSPACED = {"Chinese": "。", "Japanese": "。", "Thai": " "}


def _clean(rng: random.Random, language: str) -> str:
    words = WORDS[language].split()
    sentences = [[rng.choice(words) for _ in range(rng.randint(6, 14))] for _ in range(rng.randint(3, 12))]
    if language in UNSPACED:
        return UNSPACED[language].join("".join(s) for s in sentences) + UNSPACED[language]
    return " ".join(" ".join(s).capitalize() + "." for s in sentences)


def _poor(rng: random.Random, kind: int) -> str:
    plain = _clean(rng, "English")
    return [
        lambda: plain.upper(),
        lambda: " ".join("#$%&*@!"[rng.randrange(7)] * rng.randint(2, 4) for _ in range(40)),
        lambda: " ".join(w for w in plain.split() for _ in range(3)),
        lambda: "buy " * rng.randint(30, 60),
        lambda: "x" * 900 + " " + "y" * 700,
    ][kind]()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    languages = ["English"] * 20 + list(WORDS)
    texts = [_poor(rng, rng.randrange(5)) if rng.random() < 0.15 else _clean(rng, rng.choice(languages)) for _ in range(3000)]
    return quality.learn(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


@pytest.mark.parametrize("language", WORDS)
def test_clean_texts_are_kept(model, language):
    rng = random.Random(language)
    kept = sum(model.score(_clean(rng, language))[2] for _ in range(100))
    assert kept >= 95


@pytest.mark.parametrize("kind", range(5))
def test_poor_texts_are_caught(model, kind):
    rng = random.Random(kind)
    assert sum(model.score(_poor(rng, kind))[2] for _ in range(100)) <= 5
