CASE
  WHEN raw IS NULL THEN NULL
  WHEN TRY(decode(raw)) IS NOT NULL THEN decode(raw)
  -- Invalid UTF-8: walk the bytes as hex pairs; a valid sequence is kept, and each
  -- maximal invalid subpart (a truncated sequence or a stray byte) becomes EF BF BD.
  ELSE decode(unhex(regexp_replace(regexp_replace(regexp_replace(hex(raw),
    '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})',
    '\1<\2>', 'g'), '<[0-9A-F]+>', 'EFBFBD', 'g'), '<>', '', 'g')))
END
