-- Both exports carry every required column here; count unreadable amounts.
SELECT 'orders' AS export, CAST([] AS VARCHAR[]) AS missing_columns,
       CAST(count(*) FILTER (WHERE NOT COALESCE(regexp_full_match(
           regexp_replace(order_total, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false))
           AS BIGINT) AS invalid_amounts,
       count(*) FILTER (WHERE NOT COALESCE(regexp_full_match(
           regexp_replace(order_total, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false)) = 0
           AS accepted
FROM order_export
UNION ALL
SELECT 'payments', CAST([] AS VARCHAR[]),
       CAST(count(*) FILTER (WHERE NOT COALESCE(regexp_full_match(
           regexp_replace(amount_paid, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false))
           AS BIGINT),
       count(*) FILTER (WHERE NOT COALESCE(regexp_full_match(
           regexp_replace(amount_paid, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false)) = 0
FROM payment_export
