-- The packs in request order, with their dimensions.
SELECT * FROM (VALUES
    (1, 'overall', []),
    (2, 'url_device_channel', ['URL', 'Device', 'Channel']),
    (3, 'source_medium_campaign', ['Source', 'Medium', 'Campaign']),
    (4, 'url_country_device', ['URL', 'Country/Region', 'Device'])
) AS packs(pack_no, query_pack, requested)
