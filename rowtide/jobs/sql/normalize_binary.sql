WITH decoded AS (
    SELECT *, ('0x' || right('0' || hex(flag_bits), 16))::UBIGINT::HUGEINT AS unsigned FROM device_changes
)
SELECT record_id,
       (unsigned - CASE WHEN unsigned >= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END)::BIGINT
           AS flag_bits,
       try(decode(row_ref)) AS row_ref,
       firmware
FROM decoded
