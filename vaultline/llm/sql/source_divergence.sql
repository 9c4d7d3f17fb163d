with docs as (
    select doc_id, coalesce(lang, '') as lang, coalesce(source, '') as source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as words
    from documents),
words as (select doc_id, lang, source, unnest(words) as term from docs),
kept as (
    select lang, term, count(*) as lang_n from words group by lang, term having count(distinct doc_id) >= 10),
langs as (select lang, count(*) as terms, sum(lang_n)::hugeint as lang_total from kept group by lang),
own as (select w.lang, w.source, term, count(*) as n from words w join kept using (lang, term) group by all),
totals as (select lang, source, sum(n)::hugeint as total from own group by all),
groups as (
    select distinct d.lang, d.source, coalesce(terms, 0) as terms, coalesce(total, 0) as total, coalesce(lang_total, 0) as lang_total
    from docs d left join langs using (lang) left join totals on totals.lang = d.lang and totals.source = d.source),
shares as (
    select g.lang, g.source, k.term, coalesce(o.n, 0) as n,
           1 + (1000000000::hugeint * (coalesce(o.n, 0) + 2)) // (g.total + 2 * g.terms) as p,
           1 + (1000000000::hugeint * (k.lang_n + 2)) // (g.lang_total + 2 * g.terms) as q
    from groups g join kept k using (lang) left join own o on o.lang = g.lang and o.source = g.source and o.term = k.term),
found as (
    select a.lang, a.source, 'pair' as part, b.source as item,
           coalesce((select sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)) from shares x join shares y using (lang, term)
                     where x.lang = a.lang and x.source = a.source and y.source = b.source), 0) as value
    from groups a join groups b on a.lang = b.lang and a.source <> b.source
    union all
    select lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) from shares where n > 0 and p > q),
ranked as (
    select *, row_number() over (partition by lang, source, part order by value desc, item) as rank from found)
select lang, source, part, item, value::bigint as value, rank::int as rank from ranked where part = 'pair' or rank <= 10
