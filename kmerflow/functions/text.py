"""Column expressions for sequence-file text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name suffixes (case ignored) that pick the parser.
FASTA_SUFFIX = r"(?i)\.(fa|fasta)(\.gz)?$"
FASTQ_SUFFIX = r"(?i)\.(fastq|fq)(\.gz)?$"
GZ_SUFFIX = r"(?i)\.gz$"
# Whitespace that ends a name in hit output.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def file_format(file: Column) -> Column:
    """'fasta', 'fastq' or null (rejected) from a file name's suffix."""
    return (F.when(file.rlike(FASTA_SUFFIX), F.lit("fasta"))
            .when(file.rlike(FASTQ_SUFFIX), F.lit("fastq"))
            .when(file.rlike(GZ_SUFFIX), F.lit("fastq")))


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def header_name(rest: Column) -> Column:
    """Header text up to its first space (tabs stay in the name)."""
    return F.substring_index(rest, " ", 1)


def header_description(rest: Column) -> Column:
    """Header text after its first space, null when there is none."""
    pos = F.instr(rest, " ")
    return F.when(pos > 0, rest.substr(pos + 1, F.length(rest)))


def cut_name(name: Column) -> Column:
    """A name cut at its first whitespace of any kind."""
    return F.regexp_extract(name, "^[^ \\t\\n\\x0B\\f\\r]*", 0)
