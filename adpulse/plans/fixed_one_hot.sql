-- Hand-built one-hot text of bid attributes against fixed vocabularies, 51 slots.
SELECT req, concat_ws(',',
    CASE WHEN "stype" = '1' THEN '1' ELSE '0' END,
    CASE WHEN "stype" = '3' THEN '1' ELSE '0' END,
    CASE WHEN "stype" = '6' THEN '1' ELSE '0' END,
    CASE WHEN "stype" = '7' THEN '1' ELSE '0' END,
    CASE WHEN "stype" = '11' THEN '1' ELSE '0' END,
    CASE WHEN "stype" = '13' THEN '1' ELSE '0' END,
    CASE WHEN coalesce("stype" IN ('1', '3', '6', '7', '11', '13'), false) THEN '0' ELSE '1' END,
    CASE WHEN "position" = '0' THEN '1' ELSE '0' END,
    CASE WHEN "position" = '1' THEN '1' ELSE '0' END,
    CASE WHEN "position" = '2' THEN '1' ELSE '0' END,
    CASE WHEN coalesce("position" IN ('0', '1', '2'), false) THEN '0' ELSE '1' END,
    CASE WHEN "dt" = 'T' THEN '1' ELSE '0' END,
    CASE WHEN "dt" = 'P' THEN '1' ELSE '0' END,
    CASE WHEN coalesce("dt" IN ('T', 'P'), false) THEN '0' ELSE '1' END,
    CASE WHEN "pf" = 'A' THEN '1' ELSE '0' END,
    CASE WHEN "pf" = 'W' THEN '1' ELSE '0' END,
    CASE WHEN "pf" = 'I' THEN '1' ELSE '0' END,
    CASE WHEN coalesce("pf" IN ('A', 'W', 'I'), false) THEN '0' ELSE '1' END,
    CASE WHEN "bklevel" = '0' THEN '1' ELSE '0' END,
    CASE WHEN "bklevel" = '3' THEN '1' ELSE '0' END,
    CASE WHEN "bklevel" = '4' THEN '1' ELSE '0' END,
    CASE WHEN coalesce("bklevel" IN ('0', '3', '4'), false) THEN '0' ELSE '1' END,
    CASE WHEN "grouptype" = '201' THEN '1' ELSE '0' END,
    CASE WHEN "grouptype" = '202' THEN '1' ELSE '0' END,
    CASE WHEN "grouptype" = '203' THEN '1' ELSE '0' END,
    CASE WHEN "grouptype" = '401' THEN '1' ELSE '0' END,
    CASE WHEN "grouptype" = '402' THEN '1' ELSE '0' END,
    CASE WHEN coalesce("grouptype" IN ('201', '202', '203', '401', '402'), false) THEN '0' ELSE '1' END,
    CASE WHEN "plantype" = '200' THEN '1' ELSE '0' END,
    CASE WHEN "plantype" = '400' THEN '1' ELSE '0' END,
    CASE WHEN coalesce("plantype" IN ('200', '400'), false) THEN '0' ELSE '1' END,
    CASE WHEN "nt" = 'wifi' THEN '1' ELSE '0' END,
    CASE WHEN "nt" = '4G' THEN '1' ELSE '0' END,
    CASE WHEN "nt" = 'ethernet' THEN '1' ELSE '0' END,
    CASE WHEN coalesce("nt" IN ('wifi', '4G', 'ethernet'), false) THEN '0' ELSE '1' END,
    CASE WHEN "kernel" = 'Webkit' THEN '1' ELSE '0' END,
    CASE WHEN "kernel" = 'Presto' THEN '1' ELSE '0' END,
    CASE WHEN "kernel" = 'Gecko' THEN '1' ELSE '0' END,
    CASE WHEN "kernel" = 'Trident' THEN '1' ELSE '0' END,
    CASE WHEN "kernel" = 'Blink' THEN '1' ELSE '0' END,
    CASE WHEN coalesce("kernel" IN ('Webkit', 'Presto', 'Gecko', 'Trident', 'Blink'), false) THEN '0' ELSE '1' END,
    CASE WHEN "channel" = 'axon' THEN '1' ELSE '0' END,
    CASE WHEN "channel" = 'corvid' THEN '1' ELSE '0' END,
    CASE WHEN "channel" = 'delta' THEN '1' ELSE '0' END,
    CASE WHEN "channel" = 'ember' THEN '1' ELSE '0' END,
    CASE WHEN "channel" = 'fjord' THEN '1' ELSE '0' END,
    CASE WHEN "channel" = 'glade' THEN '1' ELSE '0' END,
    CASE WHEN "channel" = 'harbor' THEN '1' ELSE '0' END,
    CASE WHEN "channel" = 'iris' THEN '1' ELSE '0' END,
    CASE WHEN "channel" = 'jade' THEN '1' ELSE '0' END,
    CASE WHEN coalesce("channel" IN ('axon', 'corvid', 'delta', 'ember', 'fjord', 'glade', 'harbor', 'iris', 'jade'), false) THEN '0' ELSE '1' END) AS onehot
FROM bids
