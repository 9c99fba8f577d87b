"""Default lexicons for Indonesian market coverage. Operators accept them as parameters."""

# Entities that have a column in the daily trends table. Ties are broken by list order.
TRACKED_ENTITIES = ("Bank Indonesia", "BI rate", "IHSG", "rupiah", "inflasi", "OJK")

# Entities to match in a question, in priority order.
QUESTION_ENTITIES = ("IHSG", "rupiah", "inflasi", "BI rate", "OJK", "Bank Indonesia")

# Keywords for classifying the intent of a question. Ties are broken by declaration order.
INTENT_KEYWORDS = {
    "trend_analysis": (
        "tren",
        "perkembangan",
        "bulan ini",
        "minggu ini",
        "historis",
        "pergerakan",
        "naik",
        "turun",
        "fluktuasi",
    ),
    "entity_news": (
        "berita",
        "terbaru",
        "hari ini",
        "update",
        "info",
        "kabar",
        "laporan",
        "rilis",
        "pengumuman",
    ),
    "comparative": (
        "bandingkan",
        "vs",
        "versus",
        "dibanding",
        "lebih baik",
        "lebih buruk",
        "perbandingan",
    ),
    "factual_query": (
        "apa",
        "apa itu",
        "jelaskan",
        "definisi",
        "maksud",
        "artinya",
        "bagaimana cara",
    ),
}
INTENTS = tuple(INTENT_KEYWORDS)

# Fallback intent for a question that matches no keyword.
DEFAULT_INTENT = "factual_query"

# Headline words with positive or negative sentiment, regardless of the entity they describe.
POSITIVE_WORDS = (
    "membaik",
    "pulih",
    "kokoh",
    "stabil",
    "optimistis",
    "untung",
    "surplus",
    "ramai",
)
NEGATIVE_WORDS = (
    "memburuk",
    "lesu",
    "rapuh",
    "tertekan",
    "tertahan",
    "rugi",
    "krisis",
    "sulit",
)

# Headline words that indicate a metric is rising or falling.
RISING_WORDS = ("naik", "menguat", "melonjak", "menanjak", "melaju", "meningkat")
FALLING_WORDS = (
    "turun",
    "melemah",
    "merosot",
    "menyusut",
    "terkoreksi",
    "tergelincir",
    "anjlok",
)

# Negation words, which invert the polarity of what follows.
NEGATIONS = ("tidak", "tak", "belum", "bukan", "gagal")

# Conjunctions that start a new clause: additive and contrastive, temporal, and causal.
CONJUNCTIONS = (
    *(
        "dan",
        "tetapi",
        "tapi",
        "namun",
        "sedangkan",
        "sementara",
        "meski",
        "meskipun",
        "walau",
    ),
    *(
        "saat",
        "ketika",
        "selagi",
        "setelah",
        "sesudah",
        "usai",
        "sebelum",
        "begitu",
        "seiring",
    ),
    *("karena", "akibat", "sehingga"),
)

# Entities for which an increase has negative sentiment.
NEGATIVE_WHEN_RISING = ("BI rate", "inflasi")
