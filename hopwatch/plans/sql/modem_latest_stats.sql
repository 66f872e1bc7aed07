-- Per modem: valid readings and its latest reading.
WITH raw AS (
    SELECT row_number() OVER () AS rid, equip_addr, site_id, acct_nbr, svc_catg_code, svc_ocurnc, actv_flag, hse_id, hse_nbr, node, equip_stats_snr_val, equip_stats_tx_val, equip_stats_rx_val, equip_stats_dtm_gmt, serl_nbr, cmts_name, equip_stats_t3_val, port_type, item_nbr, equip_stats_fec_val, cm_icfr, ripples, upstrm_chnl_bandwidth, pre_eq_tap_9, pre_eq_tap_10, if_index FROM modem_stats
    WHERE equip_addr IS NULL OR equip_addr <> 'EQUIP_ADDR'
), cleaned AS (
    SELECT rid, nullif(trim(equip_addr, ' ' || chr(9) || chr(13) || chr(10)), '') AS equip_addr,
        nullif(trim(site_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS site_id,
        nullif(trim(acct_nbr, ' ' || chr(9) || chr(13) || chr(10)), '') AS acct_nbr,
        nullif(trim(svc_catg_code, ' ' || chr(9) || chr(13) || chr(10)), '') AS svc_catg_code,
        nullif(trim(svc_ocurnc, ' ' || chr(9) || chr(13) || chr(10)), '') AS svc_ocurnc,
        nullif(trim(actv_flag, ' ' || chr(9) || chr(13) || chr(10)), '') AS actv_flag,
        nullif(trim(hse_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS hse_id,
        nullif(trim(hse_nbr, ' ' || chr(9) || chr(13) || chr(10)), '') AS hse_nbr,
        nullif(trim(node, ' ' || chr(9) || chr(13) || chr(10)), '') AS node,
        nullif(trim(equip_stats_snr_val, ' ' || chr(9) || chr(13) || chr(10)), '') AS equip_stats_snr_val,
        nullif(trim(equip_stats_tx_val, ' ' || chr(9) || chr(13) || chr(10)), '') AS equip_stats_tx_val,
        nullif(trim(equip_stats_rx_val, ' ' || chr(9) || chr(13) || chr(10)), '') AS equip_stats_rx_val,
        nullif(trim(equip_stats_dtm_gmt, ' ' || chr(9) || chr(13) || chr(10)), '') AS equip_stats_dtm_gmt,
        nullif(trim(serl_nbr, ' ' || chr(9) || chr(13) || chr(10)), '') AS serl_nbr,
        nullif(trim(cmts_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS cmts_name,
        nullif(trim(equip_stats_t3_val, ' ' || chr(9) || chr(13) || chr(10)), '') AS equip_stats_t3_val,
        nullif(trim(port_type, ' ' || chr(9) || chr(13) || chr(10)), '') AS port_type,
        nullif(trim(item_nbr, ' ' || chr(9) || chr(13) || chr(10)), '') AS item_nbr,
        nullif(trim(equip_stats_fec_val, ' ' || chr(9) || chr(13) || chr(10)), '') AS equip_stats_fec_val,
        nullif(trim(cm_icfr, ' ' || chr(9) || chr(13) || chr(10)), '') AS cm_icfr,
        nullif(trim(ripples, ' ' || chr(9) || chr(13) || chr(10)), '') AS ripples,
        nullif(trim(upstrm_chnl_bandwidth, ' ' || chr(9) || chr(13) || chr(10)), '') AS upstrm_chnl_bandwidth,
        nullif(trim(pre_eq_tap_9, ' ' || chr(9) || chr(13) || chr(10)), '') AS pre_eq_tap_9,
        nullif(trim(pre_eq_tap_10, ' ' || chr(9) || chr(13) || chr(10)), '') AS pre_eq_tap_10,
        nullif(trim(if_index, ' ' || chr(9) || chr(13) || chr(10)), '') AS if_index
    FROM raw
), typed AS (
    SELECT rid, equip_addr AS equip_addr,
        CASE WHEN regexp_full_match(site_id, '[+-]?[0-9]+') THEN TRY_CAST(site_id AS INTEGER) END AS site_id,
        acct_nbr AS acct_nbr,
        svc_catg_code AS svc_catg_code,
        CASE WHEN regexp_full_match(svc_ocurnc, '[+-]?[0-9]+') THEN TRY_CAST(svc_ocurnc AS INTEGER) END AS svc_ocurnc,
        actv_flag AS actv_flag,
        CASE WHEN regexp_full_match(hse_id, '[+-]?[0-9]+') THEN TRY_CAST(hse_id AS BIGINT) END AS hse_id,
        hse_nbr AS hse_nbr,
        node AS node,
        CASE WHEN regexp_full_match(equip_stats_snr_val, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(equip_stats_snr_val AS DOUBLE) END AS equip_stats_snr_val,
        CASE WHEN regexp_full_match(equip_stats_tx_val, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(equip_stats_tx_val AS DOUBLE) END AS equip_stats_tx_val,
        CASE WHEN regexp_full_match(equip_stats_rx_val, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(equip_stats_rx_val AS DOUBLE) END AS equip_stats_rx_val,
        try_strptime(equip_stats_dtm_gmt, '%m/%d/%y %H:%M') AS equip_stats_dtm_gmt,
        serl_nbr AS serl_nbr,
        cmts_name AS cmts_name,
        CASE WHEN regexp_full_match(equip_stats_t3_val, '[+-]?[0-9]+') THEN TRY_CAST(equip_stats_t3_val AS INTEGER) END AS equip_stats_t3_val,
        port_type AS port_type,
        item_nbr AS item_nbr,
        CASE WHEN regexp_full_match(equip_stats_fec_val, '[+-]?[0-9]+') THEN TRY_CAST(equip_stats_fec_val AS BIGINT) END AS equip_stats_fec_val,
        CASE WHEN regexp_full_match(cm_icfr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(cm_icfr AS DOUBLE) END AS cm_icfr,
        CASE WHEN regexp_full_match(ripples, '[+-]?[0-9]+') THEN TRY_CAST(ripples AS INTEGER) END AS ripples,
        CASE WHEN regexp_full_match(upstrm_chnl_bandwidth, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(upstrm_chnl_bandwidth AS DOUBLE) END AS upstrm_chnl_bandwidth,
        CASE WHEN regexp_full_match(pre_eq_tap_9, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(pre_eq_tap_9 AS DOUBLE) END AS pre_eq_tap_9,
        CASE WHEN regexp_full_match(pre_eq_tap_10, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(pre_eq_tap_10 AS DOUBLE) END AS pre_eq_tap_10,
        CASE WHEN regexp_full_match(if_index, '[+-]?[0-9]+') THEN TRY_CAST(if_index AS INTEGER) END AS if_index
    FROM cleaned
), accepted AS (
    SELECT t.* FROM typed t JOIN cleaned c USING (rid) WHERE (c.site_id IS NULL OR t.site_id IS NOT NULL) AND (c.svc_ocurnc IS NULL OR t.svc_ocurnc IS NOT NULL) AND (c.hse_id IS NULL OR t.hse_id IS NOT NULL) AND (c.equip_stats_snr_val IS NULL OR t.equip_stats_snr_val IS NOT NULL) AND (c.equip_stats_tx_val IS NULL OR t.equip_stats_tx_val IS NOT NULL) AND (c.equip_stats_rx_val IS NULL OR t.equip_stats_rx_val IS NOT NULL) AND (c.equip_stats_dtm_gmt IS NULL OR t.equip_stats_dtm_gmt IS NOT NULL) AND (c.equip_stats_t3_val IS NULL OR t.equip_stats_t3_val IS NOT NULL) AND (c.equip_stats_fec_val IS NULL OR t.equip_stats_fec_val IS NOT NULL) AND (c.cm_icfr IS NULL OR t.cm_icfr IS NOT NULL) AND (c.ripples IS NULL OR t.ripples IS NOT NULL) AND (c.upstrm_chnl_bandwidth IS NULL OR t.upstrm_chnl_bandwidth IS NOT NULL) AND (c.pre_eq_tap_9 IS NULL OR t.pre_eq_tap_9 IS NOT NULL) AND (c.pre_eq_tap_10 IS NULL OR t.pre_eq_tap_10 IS NOT NULL) AND (c.if_index IS NULL OR t.if_index IS NOT NULL)
), ranked AS (
    SELECT a.*, row_number() OVER (PARTITION BY a.equip_addr ORDER BY a.equip_stats_dtm_gmt DESC,
        a.equip_stats_snr_val DESC NULLS LAST, r.equip_addr, r.site_id, r.acct_nbr, r.svc_catg_code, r.svc_ocurnc, r.actv_flag, r.hse_id, r.hse_nbr, r.node, r.equip_stats_snr_val, r.equip_stats_tx_val, r.equip_stats_rx_val, r.equip_stats_dtm_gmt, r.serl_nbr, r.cmts_name, r.equip_stats_t3_val, r.port_type, r.item_nbr, r.equip_stats_fec_val, r.cm_icfr, r.ripples, r.upstrm_chnl_bandwidth, r.pre_eq_tap_9, r.pre_eq_tap_10, r.if_index) AS pick,
        count(*) OVER (PARTITION BY a.equip_addr) AS readings
    FROM accepted a JOIN raw r USING (rid)
    WHERE a.equip_stats_dtm_gmt IS NOT NULL
)
SELECT equip_addr, readings, equip_stats_dtm_gmt AS reading_time, cmts_name, node,
    equip_stats_snr_val AS snr, equip_stats_tx_val AS tx, equip_stats_rx_val AS rx
FROM ranked WHERE pick = 1
