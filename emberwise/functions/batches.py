"""The rules for policy texts over Arrow batches: standardised texts, numbers and times of many columns at once.

They give what `standardize_value`, `parse_number_text` and `parse_timestamp_text` give for one column. A batch of rows is one
flat array of texts, of which each distinct one is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .dates import MAX_YEAR, MIN_YEAR
from .numeric import DECIMAL_PATTERN
from .text import INVISIBLE_MARKS, NULL_TOKENS, SENTINEL_TOKENS, WHITESPACE_RUN

DATE_TEXT = "^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"  # without a back reference, which Arrow lacks


def _kernels():
    """Functions from text arrays to arrays; being local, they travel to workers that lack this package."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def matches(texts, pattern):
        return pc.fill_null(pc.match_substring_regex(texts, pattern), False)

    def string(texts):
        plain = pc.ascii_is_printable(texts)  # such texts have something to tidy only where spaces meet each other or an end
        odd = pc.fill_null(pc.or_(pc.invert(plain), pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.starts_with(texts, " "), pc.ends_with(texts, " ")))), False)
        tidy = texts.filter(odd)
        for mark in INVISIBLE_MARKS[1:-1]:
            tidy = pc.replace_substring(tidy, mark, "")
        tidy = pc.utf8_trim(pc.replace_substring_regex(tidy, WHITESPACE_RUN, " "), " ")
        texts = pc.replace_with_mask(texts, odd, tidy)
        return pc.if_else(pc.is_in(texts, value_set=pa.array(NULL_TOKENS + SENTINEL_TOKENS, texts.type)), None, texts)

    def double(texts):
        plain = pc.utf8_trim(pc.replace_substring(texts, ",", ""), " ")
        values = pc.if_else(matches(plain, DECIMAL_PATTERN), plain, None).cast(pa.float64())
        return pc.if_else(pc.is_finite(values), values, None)

    def timestamp(texts):
        texts = pc.utf8_trim(texts, " ")
        dated = pc.fill_null(pc.is_in(pc.binary_length(texts), value_set=pa.array([10, 16, 19], pa.int32())), False)
        dated = pc.replace_with_mask(dated, dated, matches(texts.filter(dated), DATE_TEXT))  # few other texts have the length of a date
        padded = pc.ascii_rpad(texts.filter(dated), 19, "0")  # a missing time is all zeros
        digits = np.frombuffer("".join(padded.to_pylist()).encode(), np.uint8).reshape(-1, 19).astype(np.int64) - ord("0")
        year = digits[:, :4] @ [1000, 100, 10, 1]
        month, day, hour, minute, second = (10 * digits[:, i] + digits[:, i + 1] for i in (5, 8, 11, 14, 17))
        first = (12 * (year - 1970) + month - 1).astype("datetime64[M]")
        date = first.astype("datetime64[D]") + (day - 1)
        real = (year >= MIN_YEAR) & (year <= MAX_YEAR) & (month >= 1) & (month <= 12) & (date.astype("datetime64[M]") == first)
        real &= (hour < 24) & (minute < 60) & (second < 60)
        known, micros = dated.to_numpy(zero_copy_only=False).copy(), np.zeros(len(texts), np.int64)
        micros[known] = date.astype(np.int64) * 86_400_000_000 + (3600 * hour + 60 * minute + second) * 1_000_000
        known[known] = real
        return pa.array(micros, pa.timestamp("us"), mask=~known)

    return {"string": string, "double": double, "timestamp": timestamp}


def parsed_texts(columns: list[Column], kind: str) -> Column:
    """An array with the value of each raw text column: standardised (`string`), or then parsed as `double` or `timestamp`."""
    out, width, kernels = f"array<{kind}{'_ntz' * (kind == 'timestamp')}>", len(columns), _kernels()
    if not columns:
        return F.array().cast(out)

    def parse(rows):
        import numpy as np
        import pyarrow as pa

        texts = rows.flatten().dictionary_encode()
        values = kernels["string"](texts.dictionary)
        if kind != "string":
            values = kernels[kind](values)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width), values.take(texts.indices))

    return F.arrow_udf(parse, out)(F.array(*columns).cast("array<string>"))


def text_profiles(df: DataFrame, columns: list[Column], kinds: list[str]) -> DataFrame:
    """Per column, by position: rows n, n_known, n_number and n_date, whether known values differ (varies), and a digest `same`.

    Columns of the type `string` in `kinds` are standardised first. Columns have an equal digest if they are of one type and
    equal in every row.
    """
    return whole_profiles(text_summaries(df, columns, kinds))


def whole_profiles(summaries: DataFrame) -> DataFrame:
    """The profiles of `text_profiles`, with the least and the largest number of each column, from the summaries of a table's parts."""
    sums = [F.sum(c).alias(c) for c in ("n", "n_known", "n_number", "n_date")]
    in_parts = F.sort_array(F.collect_list(F.struct("part", "same")))  # one entry per part of the table
    return summaries.where(F.col("n").isNotNull()).groupBy("column").agg(
        *sums, F.min("least").alias("least"), F.max("most").alias("most"),
        (F.bool_or("varies") | F.coalesce(F.min("value") != F.max("value"), F.lit(False))).alias("varies"), F.sha2(F.to_json(in_parts), 256).alias("same"))


def text_summaries(df: DataFrame, columns: list[Column], kinds: list[str], with_values: bool = False) -> DataFrame:
    """A row for each column and part of the table, from which `whole_profiles` tells what holds for the table.

    `with_values` adds rows without n: the distinct `numbers` or `times` of a column in one batch, in order, and their `counts`.
    """
    kernels, width = _kernels(), len(columns)

    def summarise(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        parts = {"column": pa.int32(), "n": pa.int64(), "n_known": pa.int64(), "n_number": pa.int64(), "n_date": pa.int64(), "value": pa.string(), "varies": pa.bool_(),
                 "same": pa.int32(), "least": pa.float64(), "most": pa.float64(), "numbers": pa.list_(pa.float64()), "times": pa.list_(pa.timestamp("us")), "counts": pa.list_(pa.int64())}

        def rows(column, **known):
            return pa.RecordBatch.from_pydict({c: pa.array(column, t) if c == "column" else known[c] if c in known else pa.nulls(len(column), t) for c, t in parts.items()})

        is_text = np.array([k == "string" for k in kinds])
        n, counts = 0, np.zeros((3, width), np.int64)
        least, most = np.full(width, np.inf), np.full(width, -np.inf)
        some, varies, same = [None] * width, np.zeros(width, bool), [kinds.index(k) for k in kinds]
        for batch in filter(len, batches):
            raw = batch.column(0).flatten().dictionary_encode(null_encoding="encode")
            tidy = kernels["string"](raw.dictionary)
            place = raw.indices.to_numpy().reshape(-1, width).T
            changed = pc.fill_null(pc.not_equal(tidy, raw.dictionary), True)
            values = pa.concat_arrays([tidy, raw.dictionary.filter(changed)]).dictionary_encode()
            of_text = values.indices.fill_null(-1).to_numpy()
            as_read = of_text[:len(tidy)].copy()
            as_read[changed.to_numpy(zero_copy_only=False)] = of_text[len(tidy):]
            codes = np.where(is_text[:, None], of_text[place], as_read[place])
            n, known, top = n + len(batch), codes >= 0, codes.max(axis=1)
            counts[0] += known.sum(axis=1)
            for k, (kind, name) in enumerate((("double", "numbers"), ("timestamp", "times")), start=1):
                parsed = kernels[kind](values.dictionary)
                valid = np.append(parsed.is_valid(), False)[codes]  # the code of a null is -1, the last place
                in_columns = valid.sum(axis=1)
                counts[k] += in_columns
                if with_values and in_columns.any():
                    flat = parsed.view(pa.int64() if kind == "timestamp" else pa.float64()).fill_null(0).to_numpy()
                    having = np.flatnonzero(in_columns)
                    runs = [np.unique(flat[codes[i][valid[i]]], return_counts=True) for i in having]
                    if kind == "double":
                        least[having] = np.minimum(least[having], [v[0] for v, _ in runs])
                        most[having] = np.maximum(most[having], [v[-1] for v, _ in runs])
                    ends = pa.array(np.cumsum([0] + [len(v) for v, _ in runs]), pa.int32())
                    items, times_found = (pa.array(np.concatenate(x)) for x in zip(*runs))
                    yield rows(having, **{name: pa.ListArray.from_arrays(ends, items.view(parts[name].value_type)), "counts": pa.ListArray.from_arrays(ends, times_found)})
            varies |= (known & (codes != top[:, None])).any(axis=1)
            classes = {}
            for i, code in enumerate(top.tolist()):
                if code >= 0:
                    value = values.dictionary[code].as_py()
                    varies[i] |= some[i] not in (None, value)
                    some[i] = value
                same[i] = classes.setdefault((same[i], codes[i].tobytes()), i)  # the first column equal to it so far
        if n:
            yield rows(range(width), n=pa.array([n] * width), **dict(zip(("n_known", "n_number", "n_date"), map(pa.array, counts))), value=pa.array(some, pa.string()),
                       varies=pa.array(varies), same=pa.array(same, pa.int32()), least=pa.array(least), most=pa.array(most))

    found = df.select(F.array(*columns).cast("array<string>")).mapInArrow(
        summarise, "column int, n long, n_known long, n_number long, n_date long, value string, varies boolean, same int, least double, most double, "
                   "numbers array<double>, times array<timestamp_ntz>, counts array<long>")
    return found.withColumn("part", F.spark_partition_id())
