WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS serial, doc_id, text FROM documents),
words AS (
    -- The words of the target have no serial.
    SELECT
        serial,
        unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        )) AS word
    FROM (SELECT serial, text FROM docs UNION ALL SELECT NULL, text FROM benchmark)
),
spelled AS (
    -- A word's UTF-8 bytes, each from its lowest bit to its highest.
    SELECT word, [get_bit(encode(word)::BIT, xor(n, 7)::INT)::BIGINT FOR n IN range(8 * strlen(word))] AS bits
    FROM (SELECT DISTINCT word FROM words)
),
checksums AS (
    -- CRC-32 bit by bit: 3988292384 is its reversed polynomial, and 4294967295 has all 32 bits set.
    SELECT
        word,
        xor(
            list_reduce(bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295), 4294967295
        ) AS crc
    FROM spelled
),
features AS (SELECT serial, crc % 10000 AS bucket FROM words JOIN checksums USING (word)),
counts AS (SELECT bucket, count(serial) AS s, count(*) - count(serial) AS t FROM features GROUP BY bucket),
gains AS (
    SELECT
        bucket,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts
),
scored AS (
    SELECT
        doc_id,
        count(bucket) AS n_features,
        coalesce(sum(gain), 0)::BIGINT AS weight,
        (('0x' || sha256(concat('2024:', doc_id))[:8])::BIGINT::DOUBLE + 0.5) / 4294967296 AS uniform,
        weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM docs
    LEFT JOIN features USING (serial)
    LEFT JOIN gains USING (bucket)
    GROUP BY serial, doc_id
),
placed AS (
    SELECT
        *,
        row_number() OVER (ORDER BY n_features >= 20 DESC, score DESC, doc_id NULLS LAST) AS place,
        10 * count_if(n_features >= 20) OVER () // 100 AS n_drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score, if(place <= n_drawn, place, NULL) AS rank FROM placed
