-- Mapped home products, without devices and streaming packs.
-- uses: typed_product_map
SELECT * FROM typed_product_map
WHERE bundle_lob = 'FFH' AND NOT regexp_full_match(prod_name_fr, 'Stream Pack|(Main|Value) (BYOD )?(Handset|Tablet)')
