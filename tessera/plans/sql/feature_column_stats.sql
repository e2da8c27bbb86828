-- Per-feature count, mean and sample variance of the parsed page features.
WITH parsed AS (
SELECT CAST(replace(urlid, '"', '') AS BIGINT) AS id,
       replace(category, '"', '') AS category,
       [CASE WHEN replace(category_score, '"', '') = '?' THEN 0.0 ELSE CAST(replace(category_score, '"', '') AS DOUBLE) END, CASE WHEN replace(avg_link_size, '"', '') = '?' THEN 0.0 ELSE CAST(replace(avg_link_size, '"', '') AS DOUBLE) END, CASE WHEN replace(common_link_ratio, '"', '') = '?' THEN 0.0 ELSE CAST(replace(common_link_ratio, '"', '') AS DOUBLE) END, CASE WHEN replace(compression_ratio, '"', '') = '?' THEN 0.0 ELSE CAST(replace(compression_ratio, '"', '') AS DOUBLE) END, CASE WHEN replace(embed_ratio, '"', '') = '?' THEN 0.0 ELSE CAST(replace(embed_ratio, '"', '') AS DOUBLE) END, CASE WHEN replace(frame_tag_ratio, '"', '') = '?' THEN 0.0 ELSE CAST(replace(frame_tag_ratio, '"', '') AS DOUBLE) END, CASE WHEN replace(html_ratio, '"', '') = '?' THEN 0.0 ELSE CAST(replace(html_ratio, '"', '') AS DOUBLE) END, CASE WHEN replace(image_ratio, '"', '') = '?' THEN 0.0 ELSE CAST(replace(image_ratio, '"', '') AS DOUBLE) END, CASE WHEN replace(is_news, '"', '') = '?' THEN 0.0 ELSE CAST(replace(is_news, '"', '') AS DOUBLE) END, CASE WHEN replace(link_word_score, '"', '') = '?' THEN 0.0 ELSE CAST(replace(link_word_score, '"', '') AS DOUBLE) END, CASE WHEN replace(markup_free_chars, '"', '') = '?' THEN 0.0 ELSE CAST(replace(markup_free_chars, '"', '') AS DOUBLE) END, CASE WHEN replace(link_count, '"', '') = '?' THEN 0.0 ELSE CAST(replace(link_count, '"', '') AS DOUBLE) END, CASE WHEN replace(url_word_count, '"', '') = '?' THEN 0.0 ELSE CAST(replace(url_word_count, '"', '') AS DOUBLE) END, CASE WHEN replace(spelling_error_ratio, '"', '') = '?' THEN 0.0 ELSE CAST(replace(spelling_error_ratio, '"', '') AS DOUBLE) END] AS features,
       CAST(replace(label, '"', '') AS DOUBLE) AS label
FROM labeled_pages
WHERE regexp_full_match(replace(urlid, '"', ''), '^[0-9]+$')
  AND replace(label, '"', '') IN ('0', '1')
  AND (replace(category_score, '"', '') = '?' OR regexp_full_match(replace(category_score, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AND (replace(avg_link_size, '"', '') = '?' OR regexp_full_match(replace(avg_link_size, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AND (replace(common_link_ratio, '"', '') = '?' OR regexp_full_match(replace(common_link_ratio, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AND (replace(compression_ratio, '"', '') = '?' OR regexp_full_match(replace(compression_ratio, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AND (replace(embed_ratio, '"', '') = '?' OR regexp_full_match(replace(embed_ratio, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AND (replace(frame_tag_ratio, '"', '') = '?' OR regexp_full_match(replace(frame_tag_ratio, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AND (replace(html_ratio, '"', '') = '?' OR regexp_full_match(replace(html_ratio, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AND (replace(image_ratio, '"', '') = '?' OR regexp_full_match(replace(image_ratio, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AND (replace(is_news, '"', '') = '?' OR regexp_full_match(replace(is_news, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AND (replace(link_word_score, '"', '') = '?' OR regexp_full_match(replace(link_word_score, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AND (replace(markup_free_chars, '"', '') = '?' OR regexp_full_match(replace(markup_free_chars, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AND (replace(link_count, '"', '') = '?' OR regexp_full_match(replace(link_count, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AND (replace(url_word_count, '"', '') = '?' OR regexp_full_match(replace(url_word_count, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AND (replace(spelling_error_ratio, '"', '') = '?' OR regexp_full_match(replace(spelling_error_ratio, '"', ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))
), cells AS (
  SELECT unnest(range(14)) AS feature_index, unnest(features) AS x FROM parsed
), names(feature, feature_index) AS (VALUES ('category_score', 0), ('avg_link_size', 1), ('common_link_ratio', 2), ('compression_ratio', 3), ('embed_ratio', 4), ('frame_tag_ratio', 5), ('html_ratio', 6), ('image_ratio', 7), ('is_news', 8), ('link_word_score', 9), ('markup_free_chars', 10), ('link_count', 11), ('url_word_count', 12), ('spelling_error_ratio', 13))
SELECT CAST(c.feature_index AS INTEGER) AS feature_index, n.feature, count(*) AS n, avg(x) AS mean, var_samp(x) AS variance
FROM cells c JOIN names n ON n.feature_index = c.feature_index
GROUP BY c.feature_index, n.feature
