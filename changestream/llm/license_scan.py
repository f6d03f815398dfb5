"""Finding licence notices and licence tags in texts, and reading the tags' expressions.

One Aho-Corasick automaton per task finds every notice phrase and every identifier tag in a single pass
over a document's words. Behind a tag stands an expression such as ``MIT OR (Apache-2.0 AND BSD-3-Clause)``;
a shunting-yard parser puts it in postfix order and evaluates it to the licences it names and to whether
some choice allowed by it is permissive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
PHRASES = BASE_PHRASES | {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "all rights reserved": "all-rights-reserved",
    "cc by sa": "cc-by-sa",
}
TAGS = ("spdx license identifier", "license expression")

# Families of the SPDX list whose licences all permit closed derivatives, but for those in NOT_PERMISSIVE.
PERMISSIVE = frozenset(
    "0bsd afl apache blueoak bsd bsl cc0 ecl hpnd icu isc libpng mit ncsa postgresql psf python unicode unlicense upl w3c "
    "wtfpl x11 zlib zpl".split()
)
NOT_PERMISSIVE = ("bsd-protection",)

# What stands before the first hyphen of the SPDX list's (3.27) other identifiers. They hold a version but for UNNUMBERED.
UNNUMBERED = ("bsd", "cc", "hpnd", "mit")
FAMILIES = PERMISSIVE | frozenset(
    """
    3d adobe afl agpl antlr apl app apsl arphic artistic aswf autoconf bitstream bittorrent brian busl bzip2 cal catosl
    cc cddl cdl cdla cecill cern cfitsio cnri community condor cpal cpl cpol cua d dl doc dod drl efl elastic epl erlpl
    etalab eupl ferguson frameworx fsl gfdl gl2ps gpl graphics gsoap hp ibm iec ijg imlib2 info intel interbase ipl jasper
    jpl knuth lal latex2e lgpl libpng libselinux liliq linux loop lpd lpl lppl lucida lzma mackerras man martin mcphee mit
    mpeg mpi mpich2 mpl ms mtll mulanpsl naist nasa nbpl ncbi ncgl nicta nist nlod nlpl npl nposl ntp o oclc occt odbl
    odc ofl ogc ogdl ogl oldap olfl opl opubl oset osl parity pddl php plexus polyform pps psfrag python qpl rhecos rpl rpsl
    rsa sax schemereport sgi sgp4 shl simpl sissl smail snia soundex spencer ssh sspl stable sugarcrm sun swl tapr tgppl
    torque tosl ttyp0 tu ubdl ucl unicode urt vsl watcom widget xdebug xfree86 ypl zend zimbra
    """.split()
)
# The licence and exception identifiers of the list that have neither a digit nor a hyphen.
PLAIN_NAMES = frozenset(
    """
    AAL Abstyles ADSL Afmparse Aladdin AMDPLPA AML AMPAS APAFML Baekmuk Bahyph Barr Beerware blessing Borceux
    Caldera Catharon CFITSIO checkmk ClArtistic Clips Cronyx Crossword CryptoSwift CrystalStacker Cube curl
    diffmark DOC Dotseqn DSDP dtoa dvipdfm eGenix Entessa EPICS EUDatagrid Eurosym Fair FBM FreeImage FSFAP
    FSFUL FSFULLR FSFULLRSD FSFULLRWD FTL Furuseth fwlw GD Giftware Glide Glulxe GLWTPL gnuplot gtkbook Gutmann
    HaskellReport hdparm HIDAPI HPND HTMLTIDY ICU IJG ImageMagick iMatix InnoSetup Intel IPA ISC Jam jove JPNIC
    JSON Kastrup Kazlib Leptonica LGPLLR Libpng libtiff LOOP lsof magaz mailprio MakeIndex metamail Minpack MIPS
    MirOS MIT MITNFA MMIXware Motosoto mplus MTLL Multics Mup Naumen NCL NCSA NetCDF Newsletr NGPL ngrep NLPL
    Nokia NOSL Noweb NRL NTP Nunit OAR OFFIS OGTSL OML OpenSSL OpenVision PADL Pixar pkgconf Plexus pnmstitch
    PostgreSQL PPL psfrag psutils Qhull radvd Rdisc RSCPL Ruby Saxpath SCEA SchemeReport Sendmail SISSL SL
    Sleepycat SMLNJ SMPPL SNIA snprintf SOFA softSurfer Soundex SunPro SWL swrule Symlinks TCL TermReadKey
    ThirdEye threeparttable TMate TOSL TPDL TrustedQSL TTWL UCAR ulem UnixCrypt Unlicense Vim VOSTROM Wsuipa
    WTFPL wwl wxWindows Xerox Xfig xinetd xlock Xnet xpp XSkat xzoom Zed Zeeff Zlib LLGPL
    """.lower().split()
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[ \t]*(\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
BEFORE_EXPRESSION = re.compile(r"""[ \t:="']*""")
STRENGTH = {"or": 1, "and": 2, "with": 3}
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
SCHEMA = (
    "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, expressions array<string>"
)


def family(name: str) -> str:
    """What stands before the first hyphen of an identifier, such as ``gpl`` of ``gpl-2.0-only``."""
    first, hyphen, _ = name.partition("-")
    return first if hyphen else ""


def is_licence(name: str) -> bool:
    """Whether a word names a licence: one of the SPDX list or of the document's own (``LicenseRef-``)."""
    if name in PLAIN_NAMES or name in PERMISSIVE or name.startswith(("licenseref-", "documentref-")):
        return True
    return family(name) in FAMILIES and (family(name) in UNNUMBERED or any(map(str.isdigit, name)))


def is_exception(name: str) -> bool:
    return name in PLAIN_NAMES or "exception" in name or name in ("linux-syscall-note", "gpl-cc-1.0", "shl-2.0", "shl-2.1")


def is_permissive(name: str) -> bool:
    return name not in NOT_PERMISSIVE and (name in PERMISSIVE or family(name) in PERMISSIVE)


def read_expression(text: str, begin: int = 0) -> tuple[str, set[str], bool] | None:
    """The licence expression that starts at ``begin`` in ``text``: (its source, the licences in it, permissive?).

    ``with`` binds tighter than ``and``, ``and`` tighter than ``or``. The longest well-formed start counts,
    so prose behind an expression does no harm. None if there is none.
    """
    output: list[bool] = []  # whether each part read so far is permissive
    waiting: list[str] = []
    names: list[str] = []
    best, at, operand_next, brackets = None, begin, True, 0

    def apply(stack: list[bool], op: str) -> None:
        right, left = stack.pop(), stack.pop()
        stack.append({"or": left or right, "and": left and right, "with": left}[op])

    while m := TOKEN.match(text, at):
        token = m[1].translate(LOWER)
        if operand_next:
            exception = bool(waiting) and waiting[-1] == "with"
            if token == "(" and not exception:
                waiting.append(token)
                brackets += 1
            elif not (is_exception if exception else is_licence)(name := token.rstrip(".:")):
                break
            else:
                output.append(is_permissive(name))
                if not exception:
                    names.append(name)
                operand_next = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply(output, waiting.pop())
            if not waiting:
                break
            waiting.pop()
            brackets -= 1
        elif token in STRENGTH:
            while waiting and waiting[-1] != "(" and STRENGTH[waiting[-1]] >= STRENGTH[token]:
                apply(output, waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            break
        at = m.end()
        if not operand_next and not brackets:
            value = list(output)
            for op in reversed(waiting):
                apply(value, op)
            best = (at, len(names), value[0])
    return best and (text[begin : best[0]].strip(), set(names[: best[1]]), best[2])


@cache
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*PHRASES, *TAGS):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str) -> tuple:
    """Word count, places of base phrases, labels, score and expressions of one text."""
    words = WORD.findall(text.translate(LOWER))
    line = f" {' '.join(words)} "
    hits = [(end - len(phrase) - 1, phrase) for end, phrase in automaton().iter(line)]
    places, labels, base, expressions, free = [], set(), set(), [], []
    counted, word = 0, 0  # words that start before the character ``counted``
    starts = None
    for begin, phrase in sorted(hits):
        word += line.count(" ", counted, begin)
        counted = begin
        if phrase in TAGS:
            if starts is None:
                starts = [m.end() for m in WORD.finditer(text.translate(LOWER))]
            last = word + phrase.count(" ")
            if got := read_expression(text, BEFORE_EXPRESSION.match(text, starts[last]).end()):
                expressions.append(got[0])
                labels |= got[1]
                free.append(got[2])
            continue
        labels.add(PHRASES[phrase])
        free.append(is_permissive(PHRASES[phrase]))
        if phrase in BASE_PHRASES:
            base.add(PHRASES[phrase])
            places.append(word)
    score = sum(free) / len(free) if free else 0.0
    first, last = (places[0], places[-1]) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score, expressions


def scan_licenses(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences of every document: SCHEMA, with ``id`` named as in ``docs``.

    ``first_word`` and ``last_word`` count words from 0 and are null without a base phrase; ``score`` is the
    permissive share of the notices and tags found, 0 without any. A null text is empty. Repeated rows each
    get a result; other columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split(" ")[0] for c in SCHEMA.replace(", ", ",").split(",")]
        for batch in batches:
            rows = [(i, *scan_text(t or "")) for i, t in zip(batch["id"], batch["text"], strict=True)]
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    narrow = docs.select(docs[id_col].cast("long").alias("id"), docs[text].alias("text"))
    return narrow.mapInPandas(scan, SCHEMA).withColumnRenamed("id", id_col)


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, tags and labels of every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
