"""Small hand-made inputs with values worked out by hand and NumPy."""

SIX_DOCS = [
    (0, "The disk disk SCSI post", "hardware"),
    (1, "SCSI drive disk post", "hardware"),
    (2, "disk drive floppy post", "hardware"),
    (3, "NASA orbit orbit post", "space"),
    (4, "NASA shuttle", "space"),
    (5, "the shuttle orbit", "space"),
]

SIX_DOC_WEIGHTS = {
    0: {"disk": 0.860429, "scsi": 0.509571},
    1: {"disk": 0.512593, "drive": 0.607144, "scsi": 0.607144},
    2: {"disk": 0.645102, "drive": 0.764096},
    3: {"nasa": 0.447214, "orbit": 0.894427},
    4: {"nasa": 0.707107, "shuttle": 0.707107},
    5: {"orbit": 0.707107, "shuttle": 0.707107},
}

STOP = ["the"]


def six_docs(spark):
    return spark.createDataFrame(SIX_DOCS, "doc_id long, text string, label string")
